SELECT cart_id, cart.updated_at AS cart_updated_after, count(*) AS distinct_cart_rows,
       sum(quantity)::BIGINT AS total_units, sum(quantity * price::DECIMAL(38,2)) AS cart_total
FROM cart_item JOIN cart USING (cart_id) JOIN product USING (product_id)
GROUP BY ALL
