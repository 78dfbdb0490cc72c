WITH buyers AS (
    SELECT user_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value
    FROM shop_order WHERE order_status <> 'cancelled' GROUP BY ALL
)
SELECT user_id, name, email, total_orders, lifetime_value,
       rank() OVER (ORDER BY lifetime_value DESC) AS customer_rank,
       (ntile(4) OVER (ORDER BY lifetime_value DESC, user_id))::INT AS customer_quartile
FROM buyers JOIN shop_user USING (user_id)
ORDER BY lifetime_value DESC, user_id
