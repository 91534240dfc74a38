SELECT CAST(date_trunc('month', e.order_date) AS DATE) AS order_month,
       coalesce(lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')), 'unknown') AS category,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.net_amount) AS DOUBLE) AS net_amount
FROM order_items_priced l JOIN orders_enriched e ON l.order_id = e.order_id
LEFT JOIN current_products p ON l.product_id = p.product_id
WHERE e.order_date IS NOT NULL
GROUP BY 1, 2
