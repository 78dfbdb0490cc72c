WITH days AS (
    SELECT make_timestamp(epoch_us(order_date))::DATE AS sale_date, count(*) AS daily_orders,
           sum(total_amount) AS daily_revenue
    FROM shop_order WHERE order_status <> 'cancelled' GROUP BY ALL
)
SELECT *, sum(daily_revenue) OVER (ORDER BY sale_date) AS cumulative_revenue,
       ((((200 * sum(daily_revenue) OVER week)::HUGEINT + count(*) OVER week) // (2 * count(*) OVER week))::BIGINT
           * 0.01)::DECIMAL(38,2) AS moving_avg_7day
FROM days
WINDOW week AS (ORDER BY sale_date ROWS 6 PRECEDING)
ORDER BY sale_date
