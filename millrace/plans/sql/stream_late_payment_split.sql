, parsed AS (
    SELECT payment_id, landed_at,
           CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(payment_date, '%Y-%m-%d')
                WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(payment_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(payment_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(payment_date, '%d/%m/%Y') END AS payment_date
    FROM payments
)
SELECT payment_id, payment_date, landed_at AT TIME ZONE 'UTC' AS landed_at,
       CASE WHEN payment_date IS NULL THEN NULL ELSE (landed_at AT TIME ZONE 'UTC') > payment_date + INTERVAL 48 HOUR END AS is_late
FROM parsed
