SELECT user_id, order_id, order_status, payment_status
FROM shop_order JOIN payment USING (order_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC) = 1
