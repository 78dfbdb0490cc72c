SELECT product_id, product_name, stock_quantity, seller_name, contact_email
FROM product JOIN seller USING (seller_id)
WHERE stock_quantity < 25
ORDER BY stock_quantity, product_id
