WITH incoming AS (
    SELECT seq, 'shop_user' AS table_name, user_id AS key_value, user_id IN (SELECT user_id FROM shop_user) AS is_stored
    FROM request_log WHERE kind = 'new_user'
    UNION SELECT seq, 'seller', seller_id, seller_id IN (SELECT seller_id FROM seller)
    FROM request_log WHERE kind = 'new_seller'
    UNION SELECT seq, 'product', product_id, product_id IN (SELECT product_id FROM product)
    FROM request_log WHERE kind = 'new_product'
)
SELECT seq, table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' WHEN is_stored THEN 'stored_clash'
            WHEN seq > min(seq) OVER (PARTITION BY table_name, key_value) THEN 'batch_clash' END AS problem
FROM incoming
QUALIFY problem IS NOT NULL
