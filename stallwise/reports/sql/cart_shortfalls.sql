SELECT user_id, cart_id, product_id, product_name, sum(quantity)::BIGINT AS wanted, stock_quantity
FROM cart_item JOIN cart USING (cart_id) JOIN product USING (product_id)
GROUP BY ALL
HAVING wanted > stock_quantity
