SELECT 'category' AS table_name, count(*) AS row_count FROM category
UNION ALL SELECT 'seller', count(*) FROM seller
UNION ALL SELECT 'shop_user', count(*) FROM shop_user
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'cart', count(*) FROM cart
UNION ALL SELECT 'cart_item', count(*) FROM cart_item
UNION ALL SELECT 'shop_order', count(*) FROM shop_order
UNION ALL SELECT 'order_item', count(*) FROM order_item
UNION ALL SELECT 'payment', count(*) FROM payment
UNION ALL SELECT 'shipment', count(*) FROM shipment
UNION ALL SELECT 'review', count(*) FROM review
