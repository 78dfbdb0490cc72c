SELECT cart_item_id, cart_id, product_name, quantity, price, quantity * price::DECIMAL(38,2) AS line_total
FROM cart_item JOIN product USING (product_id)
