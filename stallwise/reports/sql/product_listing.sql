SELECT product_id, product_name, product.description, price, stock_quantity, seller_name, category_name, image_url
FROM product JOIN seller USING (seller_id) JOIN category USING (category_id)
ORDER BY product_id
