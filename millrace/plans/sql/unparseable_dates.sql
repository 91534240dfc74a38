SELECT DISTINCT table_name, column_name, row_id, raw_value FROM (
    SELECT 'customer_extracts' AS table_name, 'signup_date' AS column_name, customer_id AS row_id, signup_date AS raw_value FROM customer_extracts
    UNION ALL SELECT 'customer_extracts', 'updated_at', customer_id, updated_at FROM customer_extracts
    UNION ALL SELECT 'product_extracts', 'updated_at', product_id, updated_at FROM product_extracts
    UNION ALL SELECT 'shop_orders', 'order_date', order_id, order_date FROM shop_orders
    UNION ALL SELECT 'payments', 'payment_date', payment_id, payment_date FROM payments
    UNION ALL SELECT 'payments', 'settle_date', payment_id, settle_date FROM payments
    UNION ALL SELECT 'order_returns', 'return_date', return_id, return_date FROM order_returns
) v
WHERE raw_value IS NOT NULL
  AND (CASE WHEN regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2}') THEN try_strptime(raw_value, '%Y-%m-%d')
            WHEN regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(raw_value, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(raw_value, '\d{2}/\d{2}/\d{4}') THEN try_strptime(raw_value, '%d/%m/%Y') END) IS NULL
