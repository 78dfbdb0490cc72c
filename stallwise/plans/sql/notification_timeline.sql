WITH requests AS (
    SELECT DISTINCT seq, ts, kind, order_id, status FROM request_log
), changes AS (
    SELECT requests.*, payment_status AS stored_status FROM requests JOIN payment USING (order_id)
    WHERE kind = 'set_payment' AND status IN ('pending', 'completed', 'failed', 'refunded')
    UNION ALL
    SELECT requests.*, shipment_status FROM requests JOIN shipment USING (order_id)
    WHERE kind = 'set_shipment' AND status IN ('pending', 'in_transit', 'out_for_delivery', 'delivered', 'returned')
), turns AS (
    SELECT * FROM changes
    QUALIFY status <> coalesce(lag(status) OVER (PARTITION BY order_id, kind ORDER BY seq), stored_status)
), raised AS (
    SELECT order_id, NULL AS seq, 'order_placed' AS event_type, order_date AS notified_at,
           format('Your order #{} has been placed successfully.', order_id) AS message
    FROM shop_order
    UNION ALL
    SELECT order_id, seq, 'payment_received', ts, format('Payment received for order #{}', order_id)
    FROM turns WHERE status = 'completed'
    UNION ALL
    SELECT order_id, seq, 'order_delivered', ts, format('Your order #{} has been delivered.', order_id)
    FROM turns WHERE status = 'delivered'
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq NULLS FIRST, order_id) AS entry_no,
       event_type, message, notified_at, false AS is_read
FROM raised JOIN shop_order USING (order_id)
