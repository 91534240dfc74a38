SELECT customer_id, order_id, order_date, CAST(order_net_amount AS DOUBLE) AS order_net_amount,
       CAST(sum(order_net_amount) OVER w AS DOUBLE) AS running_net,
       CAST(row_number() OVER w AS INTEGER) AS order_seq
FROM order_totals WHERE order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
