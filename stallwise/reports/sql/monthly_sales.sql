WITH per_buyer AS (
    SELECT strftime(make_timestamp(epoch_us(order_date)), '%Y-%m') AS month, user_id,
           count(*) AS n, sum(total_amount) AS spent
    FROM shop_order WHERE order_status <> 'cancelled' GROUP BY ALL
)
SELECT month, sum(n)::BIGINT AS total_orders, sum(spent) AS monthly_revenue,
       ((((200 * sum(spent))::HUGEINT + sum(n)) // (2 * sum(n)))::BIGINT * 0.01)::DECIMAL(10,2) AS avg_order_value,
       count(*) AS unique_customers
FROM per_buyer
GROUP BY month
ORDER BY month DESC
