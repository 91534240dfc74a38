-- Shared definitions of the silver and gold tables for the reference SQL (DuckDB dialect).
-- Source dates are read by the first whole-string match of yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and
-- dd/MM/yyyy; anything else gives NULL.
WITH
bronze_customers AS (
    SELECT customer_id, first_name, last_name, email, loyalty_tier, extract_id,
           CASE WHEN regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(signup_date, '%Y-%m-%d')
                WHEN regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(signup_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(signup_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END AS signup_date,
           CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(updated_at, '%Y-%m-%d')
                WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(updated_at, '\d{2}/\d{2}/\d{4}') THEN try_strptime(updated_at, '%d/%m/%Y') END AS updated_at
    FROM customer_extracts
),
customer_rows AS (
    SELECT DISTINCT customer_id, first_name, last_name, email, loyalty_tier, signup_date, updated_at, extract_id
    FROM bronze_customers
),
customer_fingerprints AS (
    SELECT *, sha256(concat_ws('||', first_name, last_name, email, loyalty_tier)) AS scd_hash FROM customer_rows
),
-- A key held by several different rows of one extract keeps the latest by source time, then the
-- greatest fingerprint, then the greatest other values.
customer_picked AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, extract_id
                                     ORDER BY updated_at DESC NULLS LAST, scd_hash DESC, signup_date DESC NULLS LAST,
                                              first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                                              loyalty_tier DESC NULLS LAST) AS pick
        FROM customer_fingerprints) WHERE pick = 1
),
customer_hashed AS (
    SELECT *, lag(scd_hash) OVER (PARTITION BY customer_id ORDER BY extract_id) AS prev_hash FROM customer_picked
),
customers_scd2 AS (
    SELECT customer_id, first_name, last_name, email, loyalty_tier, signup_date, updated_at, extract_id, scd_hash,
           updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY extract_id) AS valid_to,
           lead(extract_id) OVER (PARTITION BY customer_id ORDER BY extract_id) IS NULL AS is_current
    FROM customer_hashed
    WHERE prev_hash IS NULL OR prev_hash <> scd_hash
),
bronze_products AS (
    SELECT product_id, product_name, category, unit_price, extract_id,
           CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(updated_at, '%Y-%m-%d')
                WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(updated_at, '\d{2}/\d{2}/\d{4}') THEN try_strptime(updated_at, '%d/%m/%Y') END AS updated_at
    FROM product_extracts
),
product_rows AS (
    SELECT DISTINCT product_id, product_name, category, unit_price, updated_at, extract_id FROM bronze_products
),
product_fingerprints AS (
    SELECT *, sha256(concat_ws('||', product_name, category,
                               CASE WHEN isnan(unit_price) THEN 'NaN'
                                    WHEN unit_price = 'Infinity'::DOUBLE THEN 'Infinity'
                                    WHEN unit_price = '-Infinity'::DOUBLE THEN '-Infinity'
                                    ELSE CAST(unit_price AS VARCHAR) END)) AS scd_hash
    FROM product_rows
),
product_picked AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, extract_id
                                     ORDER BY updated_at DESC NULLS LAST, scd_hash DESC, product_name DESC NULLS LAST,
                                              category DESC NULLS LAST, unit_price DESC NULLS LAST) AS pick
        FROM product_fingerprints) WHERE pick = 1
),
product_hashed AS (
    SELECT *, lag(scd_hash) OVER (PARTITION BY product_id ORDER BY extract_id) AS prev_hash FROM product_picked
),
products_scd2 AS (
    SELECT product_id, product_name, category, unit_price, updated_at, extract_id, scd_hash,
           updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY product_id ORDER BY extract_id) AS valid_to,
           lead(extract_id) OVER (PARTITION BY product_id ORDER BY extract_id) IS NULL AS is_current
    FROM product_hashed
    WHERE prev_hash IS NULL OR prev_hash <> scd_hash
),
current_customers AS (SELECT * FROM customers_scd2 WHERE is_current),
current_products AS (SELECT * FROM products_scd2 WHERE is_current),
orders_ranked AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
           row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC, customer_id DESC,
                              store_id DESC, order_date DESC, channel DESC) AS rn
    FROM (SELECT DISTINCT order_id, customer_id, store_id, order_date, status, channel, landed_at FROM shop_orders)
),
orders_latest AS (
    SELECT order_id, customer_id, store_id,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(order_date, '%d/%m/%Y') END AS order_date,
           status, channel, landed_at AT TIME ZONE 'UTC' AS landed_at, CAST(versions AS BIGINT) AS versions
    FROM orders_ranked WHERE rn = 1
),
orders_enriched AS (
    SELECT o.order_id, o.customer_id,
           CASE WHEN c.customer_id IS NOT NULL THEN concat_ws(' ', c.first_name, c.last_name) END AS customer_name,
           c.loyalty_tier AS current_loyalty_tier, o.store_id, s.store_name, s.region, o.order_date, o.status,
           o.channel AS order_channel, s.channel AS store_channel
    FROM orders_latest o
    LEFT JOIN current_customers c ON o.customer_id = c.customer_id
    LEFT JOIN stores s ON o.store_id = s.store_id
),
order_items_validated AS (
    SELECT l.product_id, l.order_item_id, l.order_id, l.quantity, l.unit_price, l.discount, l.landed_at AT TIME ZONE 'UTC' AS landed_at,
           l.quantity <= 0 AS is_negative_quantity,
           l.unit_price <= 0 AS is_negative_price,
           p.product_id IS NULL AS is_orphaned_product,
           NOT (l.quantity <= 0) AND NOT (l.unit_price <= 0) AND NOT (p.product_id IS NULL) AS is_valid
    FROM (SELECT DISTINCT * FROM order_lines) l
    LEFT JOIN (SELECT DISTINCT product_id FROM current_products) p ON l.product_id = p.product_id
),
order_items_priced AS (
    SELECT *, quantity * unit_price AS gross_amount, quantity * unit_price * (1 - discount) AS net_amount
    FROM order_items_validated WHERE is_valid
),
payments_parsed AS (
    SELECT payment_id, order_id, payment_date AS payment_date_raw, settle_date AS settle_date_raw, amount,
           payment_method, landed_at AT TIME ZONE 'UTC' AS landed_at,
           CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(payment_date, '%Y-%m-%d')
                WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(payment_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(payment_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(payment_date, '%d/%m/%Y') END AS payment_date,
           CASE WHEN regexp_full_match(settle_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(settle_date, '%Y-%m-%d')
                WHEN regexp_full_match(settle_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(settle_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(settle_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(settle_date, '%d/%m/%Y') END AS settle_date
    FROM (SELECT DISTINCT * FROM payments)
),
payments_validated AS (
    SELECT *, settle_date >= payment_date AS is_valid_settlement_sequence,
           CAST(date_diff('day', CAST(payment_date AS DATE), CAST(settle_date AS DATE)) AS INTEGER) AS settlement_lag_days
    FROM payments_parsed
),
returns_matched AS (
    SELECT r.return_id, r.order_id, r.return_date AS return_date_raw, r.refund_amount, r.reason, r.landed_at AT TIME ZONE 'UTC' AS landed_at,
           CASE WHEN regexp_full_match(r.return_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(r.return_date, '%Y-%m-%d')
                WHEN regexp_full_match(r.return_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(r.return_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(r.return_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(r.return_date, '%d/%m/%Y') END AS return_date,
           k.order_id IS NULL AS is_orphaned
    FROM (SELECT DISTINCT * FROM order_returns) r
    LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) k ON r.order_id = k.order_id
),
item_rollup AS (
    SELECT order_id, count(*) AS valid_item_count, sum(gross_amount) AS order_gross_amount,
           sum(net_amount) AS order_net_amount
    FROM order_items_priced GROUP BY order_id
),
return_rollup AS (
    SELECT order_id, count(*) AS return_count, sum(refund_amount) AS total_refund_amount
    FROM returns_matched WHERE NOT is_orphaned GROUP BY order_id
),
order_totals AS (
    SELECT e.*, CAST(coalesce(i.valid_item_count, 0) AS BIGINT) AS valid_item_count,
           CAST(coalesce(i.order_net_amount, 0) AS DOUBLE) AS order_net_amount
    FROM orders_enriched e LEFT JOIN item_rollup i ON e.order_id = i.order_id
),
fct_orders AS (
    SELECT e.*, CAST(coalesce(i.valid_item_count, 0) AS BIGINT) AS valid_item_count,
           CAST(i.order_gross_amount AS DOUBLE) AS order_gross_amount,
           CAST(coalesce(i.order_net_amount, 0) AS DOUBLE) AS order_net_amount,
           p.amount AS payment_amount, p.is_valid_settlement_sequence, p.settlement_lag_days,
           CAST(coalesce(r.return_count, 0) AS BIGINT) AS return_count,
           CAST(coalesce(r.total_refund_amount, 0) AS DOUBLE) AS total_refund_amount
    FROM orders_enriched e
    LEFT JOIN item_rollup i ON e.order_id = i.order_id
    LEFT JOIN payments_validated p ON e.order_id = p.order_id
    LEFT JOIN return_rollup r ON e.order_id = r.order_id
)
