SELECT *, (SELECT coalesce(max(review_id), 0) FROM review) + row_number() OVER (ORDER BY seq) AS review_id
FROM (SELECT DISTINCT seq, product_id, user_id FROM request_log WHERE kind = 'new_review')
