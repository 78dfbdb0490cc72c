WITH dated AS (
    SELECT courier_name, count(*) AS n, count(*) FILTER (shipment_status = 'delivered') AS arrived,
           sum(epoch_us(delivery_date) - epoch_us(order_date)) AS micros, count(*)::HUGEINT * 86400000000 AS divisor
    FROM shipment JOIN shop_order USING (order_id)
    WHERE delivery_date IS NOT NULL GROUP BY courier_name
)
SELECT courier_name, n AS total_shipments, arrived AS delivered_count,
       ((20000 * arrived + n) // (2 * n) * 0.01)::DECIMAL(5,2) AS delivery_success_rate,
       (sign(micros) * ((20 * abs(micros) + divisor) // (2 * divisor))::BIGINT * 0.1)::DECIMAL(10,1) AS avg_delivery_days
FROM dated
ORDER BY delivery_success_rate DESC, courier_name
