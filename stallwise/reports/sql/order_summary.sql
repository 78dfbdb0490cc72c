SELECT order_id, user_id, name AS customer_name, email AS customer_email, order_date, total_amount, order_status,
       payment_method, payment_status, courier_name, tracking_number, shipment_status, delivery_date
FROM shop_order JOIN payment USING (order_id) JOIN shipment USING (order_id) JOIN shop_user USING (user_id)
