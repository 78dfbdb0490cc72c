SELECT * FROM (VALUES
    ('Total Products', (SELECT count(*)::VARCHAR FROM product)),
    ('Total Orders', (SELECT count(*)::VARCHAR FROM shop_order)),
    ('Total Revenue', (SELECT '₹' || sum(total_amount) FILTER (order_status <> 'cancelled') FROM shop_order)),
    ('Total Customers', (SELECT count(*)::VARCHAR FROM shop_user))
) AS figures(metric, value)
