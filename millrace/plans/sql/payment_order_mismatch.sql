, paid AS (SELECT order_id, coalesce(sum(amount), 0) AS paid_amount FROM payments_validated GROUP BY order_id)
SELECT t.order_id, CAST(t.order_net_amount AS DOUBLE) AS order_net_amount, CAST(p.paid_amount AS DOUBLE) AS paid_amount,
       CAST(p.paid_amount - t.order_net_amount AS DOUBLE) AS difference
FROM order_totals t JOIN paid p ON t.order_id = p.order_id
WHERE abs(p.paid_amount - t.order_net_amount) > 0.01
