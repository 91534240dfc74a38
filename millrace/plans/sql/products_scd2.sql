SELECT product_id, product_name, category, unit_price, updated_at, CAST(extract_id AS INTEGER) AS extract_id,
       scd_hash, valid_from, valid_to, is_current
FROM products_scd2
