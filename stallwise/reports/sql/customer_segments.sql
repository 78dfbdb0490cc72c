WITH live AS (
    SELECT * FROM shop_order WHERE order_status <> 'cancelled'
), everyone AS (
    SELECT user_id, count(order_id) AS placed, coalesce(sum(total_amount * 100), 0)::HUGEINT AS cents
    FROM shop_user LEFT JOIN live USING (user_id) GROUP BY ALL
), segments(customer_segment, fewest) AS (
    VALUES ('VIP Customer', 5), ('Regular Customer', 3), ('Occasional Customer', 1), ('New Customer', 0)
)
SELECT customer_segment, count(*) AS customer_count,
       (((2 * sum(cents) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(38,2) AS avg_lifetime_value,
       (((20 * sum(placed) + count(*)) // (2 * count(*)))::BIGINT * 0.1)::DECIMAL(20,1) AS avg_orders_per_customer
FROM everyone ASOF JOIN segments ON placed >= fewest
GROUP BY customer_segment, fewest
ORDER BY fewest DESC
