, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM orders_latest WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, month_offset, s.cohort_size
