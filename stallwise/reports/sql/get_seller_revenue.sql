WITH ids AS (SELECT seller_id FROM seller UNION SELECT seller_id FROM request_log WHERE seller_id IS NOT NULL),
earned AS (
    SELECT seller_id, sum(quantity * price_at_purchase::DECIMAL(38,2)) AS amount
    FROM order_item JOIN product USING (product_id)
    WHERE order_id IN (SELECT order_id FROM shop_order WHERE order_status NOT IN ('cancelled', 'pending'))
    GROUP BY ALL
)
SELECT seller_id, seller_name, coalesce(amount, 0) AS revenue
FROM ids LEFT JOIN seller USING (seller_id) LEFT JOIN earned USING (seller_id)
ORDER BY revenue DESC, seller_id
