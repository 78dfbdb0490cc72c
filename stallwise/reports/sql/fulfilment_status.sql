SELECT order_id, order_status, payment_method, payment_status, payment_date,
       courier_name, tracking_number, shipment_status, delivery_date
FROM shop_order JOIN payment USING (order_id) JOIN shipment USING (order_id)
