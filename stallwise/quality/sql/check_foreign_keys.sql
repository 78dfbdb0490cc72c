SELECT seq, kind, 'seller_id' AS field_name, seller_id AS missing_id
FROM request_log ANTI JOIN seller USING (seller_id) WHERE kind = 'new_product' AND seller_id IS NOT NULL
UNION SELECT seq, kind, 'category_id', category_id
FROM request_log ANTI JOIN category USING (category_id) WHERE kind = 'new_product' AND category_id IS NOT NULL
UNION SELECT seq, kind, 'user_id', user_id
FROM request_log ANTI JOIN shop_user USING (user_id)
WHERE kind IN ('new_review', 'cart_add', 'import_order') AND user_id IS NOT NULL
UNION SELECT seq, kind, 'product_id', product_id
FROM request_log ANTI JOIN product USING (product_id)
WHERE kind IN ('new_review', 'cart_add', 'import_line') AND product_id IS NOT NULL
UNION SELECT seq, kind, 'parent_seq', parent_seq
FROM request_log
WHERE kind = 'import_line' AND parent_seq IS NOT NULL
  AND parent_seq NOT IN (SELECT seq FROM request_log WHERE kind = 'import_order')
