, gaps AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS return_month,
           (epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id))) / 86400000000.0 AS gap
    FROM orders_latest WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT return_month, CAST(count(DISTINCT customer_id) FILTER (WHERE gap > 90) AS BIGINT) AS returning_customers,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       count(DISTINCT customer_id) FILTER (WHERE gap > 90) / count(DISTINCT customer_id) AS returning_share,
       CAST(avg(gap) FILTER (WHERE gap > 90) AS DOUBLE) AS average_gap_days
FROM gaps GROUP BY return_month HAVING count(*) FILTER (WHERE gap > 90) > 0
