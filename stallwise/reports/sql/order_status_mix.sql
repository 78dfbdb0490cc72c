WITH counted AS (
    SELECT order_status, count(*) AS n, (SELECT count(*) FROM shop_order) AS whole FROM shop_order GROUP BY order_status
)
SELECT order_status, n AS order_count, ((20000 * n + whole) // (2 * whole) * 0.01)::DECIMAL(5,2) AS percentage
FROM counted
ORDER BY n DESC, order_status
