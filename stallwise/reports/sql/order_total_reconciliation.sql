SELECT order_id, total_amount AS stored_total_amount,
       coalesce(sum(quantity * price_at_purchase::DECIMAL(38,2)), 0) AS calculated_total_from_order_items,
       abs(total_amount - calculated_total_from_order_items) > 0.01 AS mismatch
FROM shop_order LEFT JOIN order_item USING (order_id)
GROUP BY order_id, total_amount
