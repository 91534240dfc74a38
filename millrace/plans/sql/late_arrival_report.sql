, events AS (
    SELECT 'shop_orders' AS table_name, landed_at,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(order_date, '%d/%m/%Y') END AS event_time
    FROM shop_orders
    UNION ALL
    SELECT 'payments', landed_at,
           CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(payment_date, '%Y-%m-%d')
                WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(payment_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(payment_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(payment_date, '%d/%m/%Y') END
    FROM payments
    UNION ALL
    SELECT 'order_returns', landed_at,
           CASE WHEN regexp_full_match(return_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(return_date, '%Y-%m-%d')
                WHEN regexp_full_match(return_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(return_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(return_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(return_date, '%d/%m/%Y') END
    FROM order_returns
),
lateness AS (
    SELECT table_name, CAST(event_time AS DATE) AS event_day,
           (epoch_us(landed_at AT TIME ZONE 'UTC') - epoch_us(event_time)) / 3600000000.0 AS hours
    FROM events WHERE event_time IS NOT NULL
)
SELECT table_name, event_day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE hours > 24) AS BIGINT) AS late_rows,
       CAST(max(hours) AS DOUBLE) AS max_lateness_hours
FROM lateness GROUP BY table_name, event_day
