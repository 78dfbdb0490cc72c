WITH paid AS (
    SELECT payment_method, total_amount FROM payment JOIN shop_order USING (order_id) WHERE order_status <> 'cancelled'
), counted AS (
    SELECT payment_method, count(*) AS n, sum(total_amount) AS amount, (SELECT count(*) FROM paid) AS whole
    FROM paid GROUP BY payment_method
)
SELECT payment_method, n AS usage_count, ((20000 * n + whole) // (2 * whole) * 0.01)::DECIMAL(5,2) AS percentage,
       amount AS total_transaction_value
FROM counted
ORDER BY n DESC, payment_method
