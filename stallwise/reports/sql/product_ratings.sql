WITH stars AS (SELECT product_id, count(*) AS n, sum(rating) AS total FROM review GROUP BY ALL)
SELECT product_id, product_name, n AS review_count,
       (((200 * total + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(3,2) AS average_rating
FROM stars JOIN product USING (product_id)
ORDER BY average_rating DESC, product_id
