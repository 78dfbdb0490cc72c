SELECT audit_id, product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY audit_id DESC) AS INT) AS recency,
       old_price, new_price, new_price - old_price AS price_change_amount, changed_by, changed_at
FROM product_price_audit
QUALIFY recency <= 5
