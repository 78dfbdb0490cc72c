WITH sold AS (
    SELECT seller_id, order_id, sum(quantity * price_at_purchase::DECIMAL(38,2)) AS revenue
    FROM order_item JOIN product USING (product_id)
    GROUP BY ALL
)
SELECT seller_id, seller_name, rating AS seller_rating,
       (SELECT count(*) FROM product WHERE product.seller_id = seller.seller_id) AS total_products,
       (SELECT count(*) FROM sold WHERE sold.seller_id = seller.seller_id) AS total_orders,
       (SELECT coalesce(sum(revenue), 0) FROM sold WHERE sold.seller_id = seller.seller_id) AS total_revenue
FROM seller
ORDER BY total_revenue DESC, seller_id
