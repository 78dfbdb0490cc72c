WITH ids AS (SELECT product_id FROM product UNION SELECT product_id FROM request_log WHERE product_id IS NOT NULL),
stars AS (SELECT product_id, count(*) AS n, sum(rating) AS total FROM review GROUP BY ALL)
SELECT product_id, (coalesce((200 * total + n) // (2 * n), 0)::BIGINT * 0.01)::DECIMAL(3,2) AS avg_rating
FROM ids LEFT JOIN stars USING (product_id)
