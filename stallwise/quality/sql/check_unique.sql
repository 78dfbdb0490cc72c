WITH requests AS (
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS form FROM request_log
), incoming AS (
    SELECT seq, 'shop_user.email' AS rule_name, json_extract_string(form, '$.email') AS sent
    FROM requests WHERE kind = 'new_user'
    UNION ALL SELECT seq, 'seller.contact_email', json_extract_string(form, '$.contact_email')
    FROM requests WHERE kind = 'new_seller'
    UNION ALL SELECT seq, 'review.product_user', product_id || '/' || user_id FROM requests WHERE kind = 'new_review'
), held AS (
    SELECT 'shop_user.email' AS rule_name, email AS sent, true AS is_stored FROM shop_user
    UNION SELECT 'seller.contact_email', contact_email, true FROM seller
    UNION SELECT 'review.product_user', product_id || '/' || user_id, true FROM review
)
SELECT seq, rule_name,
       CASE WHEN is_stored THEN 'stored_clash'
            WHEN seq > min(seq) OVER (PARTITION BY rule_name, sent) THEN 'batch_clash' END AS problem
FROM incoming LEFT JOIN held USING (rule_name, sent)
WHERE sent IS NOT NULL
QUALIFY problem IS NOT NULL
