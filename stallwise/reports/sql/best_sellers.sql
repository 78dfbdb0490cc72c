WITH per_order AS (
    SELECT product_id, order_id, sum(quantity) AS units FROM order_item
    WHERE order_id IN (SELECT order_id FROM shop_order WHERE order_status <> 'cancelled')
    GROUP BY ALL
)
SELECT product_id, product_name, sum(units)::BIGINT AS total_quantity_sold, count(*) AS number_of_orders
FROM per_order JOIN product USING (product_id)
GROUP BY ALL
ORDER BY total_quantity_sold DESC, product_id
LIMIT 5
