WITH per_name AS (
    SELECT category_id, product_name, sum(quantity)::BIGINT AS units,
           sum(quantity * price_at_purchase::DECIMAL(38,2)) AS revenue
    FROM order_item JOIN product USING (product_id)
    WHERE order_id IN (SELECT order_id FROM shop_order WHERE order_status <> 'cancelled')
    GROUP BY ALL
), placed AS (
    SELECT *, rank() OVER (PARTITION BY category_id ORDER BY units DESC) - 1 AS ahead,
           greatest(count(*) OVER (PARTITION BY category_id) - 1, 1) AS rivals
    FROM per_name
)
SELECT category_name, product_name, units AS total_units_sold, revenue AS total_revenue,
       ahead + 1 AS sales_rank_in_category,
       ((200 * ahead + rivals) // (2 * rivals) * 0.01)::DECIMAL(3,2) AS percentile_rank
FROM placed JOIN category USING (category_id)
ORDER BY category_name, ahead, product_name
