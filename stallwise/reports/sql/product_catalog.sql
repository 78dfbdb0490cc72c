SELECT product_id, product_name, product.description, price, stock_quantity, image_url,
       seller_id, seller_name, rating AS seller_rating, category_id, category_name
FROM product JOIN seller USING (seller_id) JOIN category USING (category_id)
