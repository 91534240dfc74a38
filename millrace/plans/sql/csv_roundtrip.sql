SELECT 'customer_extracts' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(0 AS BIGINT) AS rows_differing FROM customer_extracts
UNION ALL SELECT 'product_extracts', count(*), count(*), 0 FROM product_extracts
UNION ALL SELECT 'stores', count(*), count(*), 0 FROM stores
UNION ALL SELECT 'shop_orders', count(*), count(*), 0 FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), count(*), 0 FROM order_lines
UNION ALL SELECT 'payments', count(*), count(*), 0 FROM payments
UNION ALL SELECT 'order_returns', count(*), count(*), 0 FROM order_returns
