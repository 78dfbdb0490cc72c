WITH per_order AS (
    SELECT category_id, order_id, sum(quantity) AS units, sum(quantity * price_at_purchase::DECIMAL(38,2)) AS revenue
    FROM order_item JOIN product USING (product_id)
    WHERE order_id IN (SELECT order_id FROM shop_order WHERE order_status <> 'cancelled')
    GROUP BY ALL
)
SELECT category_name, count(*) AS total_orders, sum(units)::BIGINT AS total_units_sold, sum(revenue) AS total_revenue
FROM per_order JOIN category USING (category_id)
GROUP BY ALL
ORDER BY total_revenue DESC, category_name
