SELECT * FROM products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extract_date DESC) = 1
