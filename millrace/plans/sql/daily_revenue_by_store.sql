SELECT CAST(e.order_date AS DATE) AS order_day, e.store_id, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.gross_amount) AS DOUBLE) AS gross_amount,
       CAST(sum(l.net_amount) AS DOUBLE) AS net_amount
FROM order_items_priced l JOIN orders_enriched e ON l.order_id = e.order_id
GROUP BY order_day, e.store_id
