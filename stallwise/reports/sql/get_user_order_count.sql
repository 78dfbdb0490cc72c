WITH ids AS (SELECT user_id FROM shop_user UNION SELECT user_id FROM request_log WHERE user_id IS NOT NULL)
SELECT user_id, count(order_id) AS order_count FROM ids LEFT JOIN shop_order USING (user_id) GROUP BY ALL
