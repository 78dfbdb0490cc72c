WITH sold AS (
    SELECT product_id, count(DISTINCT order_id) AS in_orders, sum(quantity)::BIGINT AS units, count(*) AS n,
           sum(quantity * price_at_purchase::DECIMAL(38,2)) AS revenue, sum(price_at_purchase * 100)::HUGEINT AS cents
    FROM order_item GROUP BY ALL
)
SELECT product_id, product_name, category_name, coalesce(in_orders, 0) AS times_ordered,
       units AS total_units_sold, revenue AS total_revenue,
       (((2 * cents + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(10,2) AS avg_selling_price, price AS current_price
FROM product JOIN category USING (category_id) LEFT JOIN sold USING (product_id)
ORDER BY revenue DESC NULLS LAST, product_id
