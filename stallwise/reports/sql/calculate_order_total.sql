WITH ids AS (SELECT order_id FROM shop_order UNION SELECT order_id FROM request_log WHERE order_id IS NOT NULL)
SELECT order_id, coalesce(sum(quantity * price_at_purchase::DECIMAL(38,2)), 0) AS order_total
FROM ids LEFT JOIN order_item USING (order_id)
GROUP BY ALL
