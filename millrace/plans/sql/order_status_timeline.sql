, rows AS (SELECT DISTINCT order_id, status, landed_at FROM shop_orders),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, status) AS n,
           lag(status) OVER (PARTITION BY order_id ORDER BY landed_at, status) AS prev_status
    FROM rows
),
steps AS (SELECT * FROM marked WHERE n = 1 OR prev_status IS DISTINCT FROM status)
SELECT order_id, status, landed_at AT TIME ZONE 'UTC' AS changed_at,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY landed_at, status) AS INTEGER) AS change_seq,
       CAST((epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (PARTITION BY order_id ORDER BY landed_at, status))) / 3600000000.0 AS DOUBLE) AS hours_since_previous
FROM steps
