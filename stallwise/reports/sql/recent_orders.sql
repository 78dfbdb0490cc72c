WITH windows AS (
    SELECT days_back, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS window_end,
           window_end - to_hours(24 * days_back) AS window_start
    FROM (VALUES (1), (2), (3), (5)) AS spans(days_back)
)
SELECT days_back, window_start, count(order_id) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM windows
LEFT JOIN shop_order ON order_status <> 'cancelled' AND order_date >= window_start AND order_date < window_end
GROUP BY ALL
