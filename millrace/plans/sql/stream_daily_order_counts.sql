, parsed AS (
    SELECT DISTINCT order_id, customer_id, store_id, order_date AS order_date_raw, status, channel, landed_at,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(order_date, '%d/%m/%Y') END AS order_ts
    FROM shop_orders
)
SELECT CAST(order_ts AS DATE) AS order_day, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS rows
FROM parsed
WHERE order_ts IS NOT NULL AND NOT ((landed_at AT TIME ZONE 'UTC') > order_ts + INTERVAL 48 HOUR)
GROUP BY 1
