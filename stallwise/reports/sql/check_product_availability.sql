SELECT DISTINCT seq, product_id, quantity, if(stock_quantity IS NULL, false, stock_quantity >= quantity) AS available
FROM request_log LEFT JOIN product USING (product_id)
WHERE kind = 'check_stock'
