, per AS (
    SELECT customer_id,
           CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(order_date))) / 86400000000.0) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           CAST(sum(order_net_amount) AS DOUBLE) AS monetary
    FROM order_totals WHERE order_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM per
