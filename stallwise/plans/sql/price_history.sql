WITH steps AS (
    SELECT product_id, seq, amount AS new_price, coalesce(actor, 'batch') AS changed_by, ts AS changed_at,
           coalesce(lag(amount) OVER (PARTITION BY product_id ORDER BY seq), price) AS old_price
    FROM (SELECT DISTINCT * FROM request_log WHERE kind = 'set_price' AND amount > 0) JOIN product USING (product_id)
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY seq DESC))::INT AS recency, seq,
       old_price, new_price, (new_price - old_price)::DECIMAL(10,2) AS price_change_amount, changed_by, changed_at
FROM steps
WHERE old_price <> new_price
QUALIFY recency <= 5
