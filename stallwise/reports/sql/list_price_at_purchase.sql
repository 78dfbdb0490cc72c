WITH audit AS (
    FROM product_price_audit WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND changed_at IS NOT NULL
), lines AS (
    SELECT *,
           (SELECT max({'at': changed_at, 'id': audit_id, 'price': new_price}) FROM audit
            WHERE audit.product_id = product.product_id AND changed_at <= order_date) AS newest,
           (SELECT min({'at': changed_at, 'id': audit_id, 'price': old_price}) FROM audit
            WHERE audit.product_id = product.product_id) AS oldest
    FROM order_item JOIN shop_order USING (order_id) JOIN product USING (product_id)
)
SELECT order_item_id, order_id, product_id, order_date, quantity, price_at_purchase,
       coalesce(newest.price, oldest.price, price) AS list_price,
       if(newest IS NOT NULL, 'after_change', if(oldest IS NOT NULL, 'before_change', 'current')) AS price_source,
       coalesce(newest.id, oldest.id) AS audit_id,
       CAST(CAST(quantity AS DECIMAL(20,0)) * (list_price - price_at_purchase) AS DECIMAL(38,2)) AS discount
FROM lines
