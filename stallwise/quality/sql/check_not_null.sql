WITH requests AS (
    SELECT DISTINCT seq, kind, to_json(request_log) AS sent,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*[{]'), payload, NULL) AS form
    FROM request_log
), in_columns AS (
    SELECT kind, unnest(fields) AS field_name FROM (VALUES
        ('new_product', ['seller_id', 'category_id']),
        ('new_review', ['product_id', 'user_id', 'rating']),
        ('cart_add', ['user_id', 'product_id', 'quantity']),
        ('checkout', ['user_id', 'payment_method', 'courier_name']),
        ('import_order', ['user_id', 'amount']),
        ('import_line', ['parent_seq', 'product_id', 'quantity', 'amount'])
    ) AS required(kind, fields)
), in_payload AS (
    SELECT kind, unnest(fields) AS field_name FROM (VALUES
        ('new_user', ['name', 'email']),
        ('new_seller', ['seller_name', 'contact_email']),
        ('new_product', ['product_name', 'price', 'stock_quantity'])
    ) AS required(kind, fields)
)
SELECT seq, kind, field_name FROM requests JOIN in_columns USING (kind)
WHERE json_extract_string(sent, '$.' || field_name) IS NULL
UNION
SELECT seq, kind, if(form IS NULL, 'payload', field_name) FROM requests JOIN in_payload USING (kind)
WHERE json_extract_string(form, '$.' || field_name) IS NULL
  AND (field_name <> 'stock_quantity' OR json_exists(form, '$.stock_quantity'))
