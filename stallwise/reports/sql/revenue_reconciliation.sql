WITH per_order AS (
    SELECT order_id, strftime(make_timestamp(epoch_us(order_date)), '%Y-%m') AS month, total_amount,
           order_status <> 'cancelled' AS live, order_status NOT IN ('cancelled', 'pending') AS earned,
           coalesce(sum(quantity * price_at_purchase::DECIMAL(38,2)), 0) AS lines
    FROM shop_order LEFT JOIN order_item USING (order_id) GROUP BY ALL
)
SELECT month, sum(lines) AS all_line_revenue, sum(if(live, lines, 0)) AS live_line_revenue,
       sum(if(earned, lines, 0)) AS earned_line_revenue, sum(if(live, total_amount, 0)) AS live_order_revenue,
       sum(if(live, total_amount - lines, 0)) AS total_gap,
       count(*) FILTER (live AND abs(total_amount - lines) > 0.01) AS mismatched_orders
FROM per_order
GROUP BY month
