SELECT product_name, count(*) AS match_count, min(product_id) AS product_id FROM product GROUP BY product_name
