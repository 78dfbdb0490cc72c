WITH shares AS (
    SELECT seller_id, order_id, sum(quantity * price_at_purchase::DECIMAL(38,2)) AS seller_revenue
    FROM order_item JOIN product USING (product_id)
    GROUP BY ALL
)
SELECT seller_id, order_id, order_date, name AS customer_name, email AS customer_email, order_status, seller_revenue
FROM shares JOIN shop_order USING (order_id) JOIN shop_user USING (user_id)
ORDER BY seller_id, order_date DESC, order_id
