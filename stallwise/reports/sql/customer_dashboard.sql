WITH newest AS (
    SELECT user_id, order_id, total_amount, order_status, payment_status, shipment_status, delivery_date
    FROM shop_order JOIN payment USING (order_id) JOIN shipment USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC) = 1
), held AS (
    SELECT user_id, count(*) AS lines, sum(quantity * price::DECIMAL(38,2)) AS worth
    FROM cart_item JOIN cart USING (cart_id) JOIN product USING (product_id) GROUP BY ALL
)
SELECT user_id, name, email,
       (SELECT count(*) FROM shop_order WHERE shop_order.user_id = shop_user.user_id) AS total_orders,
       order_id AS latest_order_id, total_amount, order_status, payment_status, shipment_status, delivery_date,
       coalesce(lines, 0) AS cart_lines, coalesce(worth, 0) AS cart_value,
       (SELECT count(*) FROM review WHERE review.user_id = shop_user.user_id) AS review_count
FROM shop_user LEFT JOIN newest USING (user_id) LEFT JOIN held USING (user_id)
