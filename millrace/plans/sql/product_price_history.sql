SELECT product_id, CAST(extract_id AS INTEGER) AS extract_id, valid_from, unit_price,
       lag(unit_price) OVER w AS previous_price,
       CAST(CASE WHEN lag(unit_price) OVER w <> 0 THEN (unit_price - lag(unit_price) OVER w) / lag(unit_price) OVER w END AS DOUBLE) AS price_change
FROM products_scd2
WINDOW w AS (PARTITION BY product_id ORDER BY extract_id)
