SELECT user_id, order_id, order_date, total_amount, order_status,
       payment_method, payment_status, courier_name, tracking_number, shipment_status
FROM shop_order JOIN payment USING (order_id) JOIN shipment USING (order_id)
ORDER BY user_id, order_date DESC, order_id
