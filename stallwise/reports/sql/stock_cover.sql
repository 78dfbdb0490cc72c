WITH pace AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold
    FROM order_item JOIN shop_order USING (order_id)
    WHERE order_status <> 'cancelled'
      AND order_date >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY ALL
)
SELECT product_id, product_name, stock_quantity, units_sold,
       ((600::BIGINT * stock_quantity + units_sold) // (2 * units_sold) * 0.1)::DECIMAL(20,1) AS days_of_cover
FROM pace JOIN product USING (product_id)
ORDER BY days_of_cover, product_id
