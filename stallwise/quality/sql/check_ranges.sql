WITH numerals AS (
    SELECT seq, kind, field_name, json_extract_string(if(json_valid(payload), payload, NULL), '$.' || field_name) AS sent
    FROM request_log JOIN (VALUES
        ('new_seller', 'rating'), ('new_product', 'price'), ('new_product', 'stock_quantity')
    ) AS numeric_fields(kind, field_name) USING (kind)
), numbers AS (
    SELECT seq, kind, field_name, try_cast(trim(sent) AS DECIMAL(12,2)) AS bad_value FROM numerals
    WHERE regexp_full_match(sent, if(field_name = 'stock_quantity', ' *[+-]?[0-9]+ *', ' *[+-]?[0-9]*[.]?[0-9]* *'))
)
SELECT * FROM numbers
WHERE CASE field_name
    WHEN 'rating' THEN abs(bad_value) < 10 AND bad_value NOT BETWEEN 0 AND 5
    WHEN 'price' THEN bad_value > -100000000 AND bad_value <= 0
    ELSE bad_value BETWEEN -2147483648 AND -1 END
UNION SELECT seq, kind, 'rating', rating FROM request_log WHERE kind = 'new_review' AND rating NOT BETWEEN 1 AND 5
UNION SELECT seq, kind, 'quantity', quantity FROM request_log
WHERE kind IN ('cart_set', 'import_line') AND quantity <= 0 OR kind = 'set_stock' AND quantity < 0
UNION SELECT seq, kind, 'amount', amount FROM request_log
WHERE kind IN ('import_line', 'set_price') AND amount <= 0 OR kind IN ('import_order', 'set_total') AND amount < 0
