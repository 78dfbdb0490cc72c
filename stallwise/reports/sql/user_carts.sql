SELECT user_id, name, email, cart_id, created_date, updated_at FROM shop_user JOIN cart USING (user_id)
