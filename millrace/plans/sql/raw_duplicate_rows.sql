SELECT 'customer_extracts' AS table_name, CAST((SELECT count(*) FROM customer_extracts) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM customer_extracts)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM customer_extracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_extracts)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customer_extracts) GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'product_extracts', (SELECT count(*) FROM product_extracts), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_extracts)),
       (SELECT count(*) FROM product_extracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_extracts)),
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM product_extracts) GROUP BY product_id HAVING count(*) > 1))
UNION ALL
SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)),
       (SELECT count(*) FROM stores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)),
       (SELECT count(*) FROM (SELECT store_id FROM (SELECT DISTINCT * FROM stores) GROUP BY store_id HAVING count(*) > 1))
UNION ALL
SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
       (SELECT count(*) FROM (SELECT order_item_id FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_item_id HAVING count(*) > 1))
UNION ALL
SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
       (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
       (SELECT count(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_id HAVING count(*) > 1))
UNION ALL
SELECT 'order_returns', (SELECT count(*) FROM order_returns), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_returns)),
       (SELECT count(*) FROM order_returns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_returns)),
       (SELECT count(*) FROM (SELECT return_id FROM (SELECT DISTINCT * FROM order_returns) GROUP BY return_id HAVING count(*) > 1))
