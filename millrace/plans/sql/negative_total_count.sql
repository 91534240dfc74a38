SELECT CAST(count(*) FILTER (WHERE order_net_amount < 0) AS BIGINT) AS negative_net_rows,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_net_amount < 0) AS BIGINT) AS negative_net_orders
FROM fct_orders
