WITH limits(kind, field_name, longest, too_big) AS (VALUES
    ('checkout', 'courier_name', 255, NULL), ('import_order', 'courier_name', 255, NULL),
    ('new_user', 'name', 255, NULL), ('new_user', 'email', 255, NULL), ('new_user', 'phone', 20, NULL),
    ('new_seller', 'seller_name', 255, NULL), ('new_seller', 'contact_email', 255, NULL), ('new_seller', 'rating', NULL, 10),
    ('new_product', 'product_name', 255, NULL), ('new_product', 'image_url', 500, NULL),
    ('new_product', 'price', NULL, 100000000), ('new_product', 'stock_quantity', NULL, NULL)
), fields AS (
    SELECT DISTINCT seq, limits.*, if(
        field_name = 'courier_name', courier_name,
        json_extract_string(if(json_valid(payload), payload, NULL), '$.' || field_name)
    ) AS sent
    FROM request_log JOIN limits USING (kind)
)
SELECT seq, kind, field_name, CASE
    WHEN longest IS NOT NULL THEN if(length(sent) > longest, 'too_long', NULL)
    WHEN NOT regexp_matches(sent, '[0-9]') OR NOT regexp_full_match(sent, ' *[+-]?[0-9]*[.]?[0-9]* *') THEN 'unreadable'
    WHEN too_big IS NOT NULL THEN if(abs(try_cast(trim(sent) AS DECIMAL(38,2))) < too_big, NULL, 'overflow')
    WHEN contains(sent, '.') THEN 'unreadable'
    WHEN try_cast(trim(sent) AS INTEGER) IS NULL THEN 'overflow' END AS problem
FROM fields
WHERE sent IS NOT NULL AND problem IS NOT NULL
