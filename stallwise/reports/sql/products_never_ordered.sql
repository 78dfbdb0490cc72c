SELECT product_id, product_name, price, stock_quantity, seller_name
FROM product JOIN seller USING (seller_id) ANTI JOIN order_item USING (product_id)
ORDER BY product_id
