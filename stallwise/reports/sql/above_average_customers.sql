WITH buyers AS (
    SELECT user_id, count(*) AS n, sum(total_amount * 100)::HUGEINT AS cents
    FROM shop_order WHERE order_status <> 'cancelled' GROUP BY ALL
), compared AS (
    SELECT *, sum(n) OVER () AS all_n, sum(cents) OVER () AS all_cents FROM buyers
)
SELECT user_id, name, email, n AS total_orders,
       (((2 * cents + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(10,2) AS avg_order_value,
       (((2 * all_cents + all_n) // (2 * all_n))::BIGINT * 0.01)::DECIMAL(10,2) AS overall_avg
FROM compared JOIN shop_user USING (user_id)
WHERE cents * all_n > all_cents * n
ORDER BY avg_order_value DESC, user_id
