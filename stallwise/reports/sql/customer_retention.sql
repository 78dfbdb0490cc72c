WITH live AS (
    SELECT user_id, date_trunc('month', make_timestamp(epoch_us(order_date))) AS bought_in
    FROM shop_order WHERE order_status <> 'cancelled'
), firsts AS (
    SELECT user_id, min(bought_in) AS joined, count(*) OVER (PARTITION BY min(bought_in)) AS size
    FROM live GROUP BY user_id
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, bought_in)::INT AS months_later,
       count(DISTINCT user_id) AS customers,
       ((20000 * customers + size) // (2 * size) * 0.01)::DECIMAL(5,2) AS percentage
FROM live JOIN firsts USING (user_id)
GROUP BY joined, bought_in, size
ORDER BY cohort, months_later
