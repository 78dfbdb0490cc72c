WITH counted AS (SELECT rating, count(*) AS n, (SELECT count(*) FROM review) AS whole FROM review GROUP BY rating)
SELECT rating, n AS review_count, ((20000 * n + whole) // (2 * whole) * 0.01)::DECIMAL(5,2) AS percentage
FROM counted
ORDER BY rating DESC
