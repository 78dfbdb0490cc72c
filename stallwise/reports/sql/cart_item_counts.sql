SELECT cart_id, (SELECT count(*) FROM cart_item WHERE cart_item.cart_id = cart.cart_id) AS remaining_cart_items FROM cart
