WITH held AS (
    SELECT user_id, count(*) AS lines, sum(quantity * price::DECIMAL(38,2)) AS worth, max(added_at) AS last_cart_update
    FROM cart_item JOIN cart USING (cart_id) JOIN product USING (product_id) GROUP BY ALL
), ordered AS (
    SELECT user_id, count(*) AS n, max(order_date) AS newest FROM shop_order GROUP BY ALL
)
SELECT user_id, name, email, lines * coalesce(n, 1) AS items_in_cart, worth * coalesce(n, 1) AS cart_value,
       last_cart_update, coalesce(newest, to_timestamp(0)) AS last_order_date
FROM held JOIN shop_user USING (user_id) LEFT JOIN ordered USING (user_id)
ORDER BY cart_value DESC, user_id
