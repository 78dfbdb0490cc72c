SELECT user_id, review_id, product_name, rating, comment,
       (((200 * sum(rating) OVER same + count(*) OVER same) // (2 * count(*) OVER same))::BIGINT * 0.01)::DECIMAL(3,2)
           AS current_product_avg_rating
FROM review JOIN product USING (product_id)
WINDOW same AS (PARTITION BY product_id)
ORDER BY user_id, review_id
