SELECT customer_id, order_id, order_date,
       lag(order_id) OVER w AS previous_order_id,
       lag(order_date) OVER w AS previous_order_date,
       CAST((epoch_us(order_date) - epoch_us(lag(order_date) OVER w)) / 86400000000.0 AS DOUBLE) AS gap_days
FROM orders_latest WHERE order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
