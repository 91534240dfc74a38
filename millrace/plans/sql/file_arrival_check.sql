, landed AS (
    SELECT 'shop_orders' AS table_name, landed_at FROM shop_orders
    UNION ALL SELECT 'order_lines', landed_at FROM order_lines
    UNION ALL SELECT 'payments', landed_at FROM payments
    UNION ALL SELECT 'order_returns', landed_at FROM order_returns
),
per_day AS (
    SELECT table_name, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, count(*) AS n FROM landed GROUP BY ALL
),
calendar AS (
    SELECT table_name, CAST(unnest(generate_series(min(landed_day), max(landed_day), INTERVAL 1 DAY)) AS DATE) AS landed_day
    FROM per_day GROUP BY table_name
),
filled AS (
    SELECT c.table_name, c.landed_day, CAST(coalesce(d.n, 0) AS BIGINT) AS rows
    FROM calendar c LEFT JOIN per_day d USING (table_name, landed_day)
),
usual AS (
    SELECT a.table_name, a.landed_day, a.rows,
           CASE WHEN count(b.rows) = 7 THEN CAST(median(b.rows) AS BIGINT) END AS usual_rows
    FROM filled a LEFT JOIN filled b
      ON a.table_name = b.table_name AND b.landed_day BETWEEN a.landed_day - 7 AND a.landed_day - 1
    GROUP BY ALL
)
SELECT *, CASE WHEN rows = 0 THEN 'missing' WHEN rows < usual_rows / 2 THEN 'low' ELSE 'ok' END AS status FROM usual
