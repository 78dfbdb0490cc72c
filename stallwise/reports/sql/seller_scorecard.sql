WITH listings AS (
    SELECT seller_id, count(*) AS products, count(*) FILTER (stock_quantity < 25) AS low,
           count(*) FILTER (product_id NOT IN (SELECT product_id FROM order_item)) AS unsold
    FROM product GROUP BY seller_id
), sales AS (
    SELECT seller_id,
           sum(quantity * price_at_purchase::DECIMAL(38,2)) AS live,
           sum(quantity * price_at_purchase::DECIMAL(38,2)) FILTER (order_status <> 'pending') AS earned
    FROM order_item JOIN shop_order USING (order_id) JOIN product USING (product_id)
    WHERE order_status <> 'cancelled' GROUP BY seller_id
), stars AS (
    SELECT seller_id, count(*) AS n, sum(rating) AS total FROM review JOIN product USING (product_id) GROUP BY seller_id
)
SELECT seller_id, seller_name, coalesce(products, 0) AS total_products, coalesce(low, 0) AS low_stock_products,
       coalesce(unsold, 0) AS unsold_products, coalesce(live, 0) AS live_revenue, coalesce(earned, 0) AS earned_revenue,
       coalesce(n, 0) AS review_count,
       (coalesce((200 * total + n) // (2 * n), 0)::BIGINT * 0.01)::DECIMAL(3,2) AS average_rating,
       rank() OVER (ORDER BY coalesce(earned, 0) DESC) AS revenue_rank
FROM seller LEFT JOIN listings USING (seller_id) LEFT JOIN sales USING (seller_id) LEFT JOIN stars USING (seller_id)
