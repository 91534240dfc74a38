SELECT t.customer_id, CAST(count(DISTINCT t.order_id) AS BIGINT) AS orders, min(t.order_date) AS first_order_date,
       max(t.order_date) AS last_order_date, CAST(sum(t.order_net_amount) AS DOUBLE) AS net_amount,
       CAST(sum(coalesce(r.return_count, 0)) AS BIGINT) AS return_count,
       CAST(sum(coalesce(r.total_refund_amount, 0)) AS DOUBLE) AS refund_amount
FROM order_totals t LEFT JOIN return_rollup r ON t.order_id = r.order_id
GROUP BY t.customer_id
