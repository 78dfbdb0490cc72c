SELECT order_id, order_item_id, product_name, quantity, price_at_purchase,
       quantity * price_at_purchase::DECIMAL(38,2) AS line_total
FROM order_item JOIN product USING (product_id)
