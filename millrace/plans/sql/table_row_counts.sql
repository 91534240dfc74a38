SELECT 'customer_extracts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_extracts
UNION ALL SELECT 'product_extracts', count(*) FROM product_extracts
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'order_returns', count(*) FROM order_returns
