SELECT order_item_id, order_id, product_name, quantity, price_at_purchase,
       quantity * price_at_purchase::DECIMAL(38,2) AS line_total, price AS current_product_price
FROM order_item JOIN product USING (product_id)
ORDER BY order_item_id
