SELECT user_id, name, email, phone FROM shop_user ANTI JOIN shop_order USING (user_id)
