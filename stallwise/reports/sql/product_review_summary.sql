WITH stars AS (SELECT product_id, count(*) AS n, sum(rating) AS total FROM review GROUP BY ALL)
SELECT product_id, product_name,
       (coalesce((200 * total + n) // (2 * n), 0)::BIGINT * 0.01)::DECIMAL(3,2) AS product_avg_rating,
       coalesce(n, 0) AS review_count
FROM product LEFT JOIN stars USING (product_id)
