SELECT 'customers' AS entity, customer_id AS key_id, CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS open_rows
FROM customers_scd2 GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) <> 1
UNION ALL
SELECT 'products', product_id, count(*) FILTER (WHERE is_current)
FROM products_scd2 GROUP BY product_id HAVING count(*) FILTER (WHERE is_current) <> 1
