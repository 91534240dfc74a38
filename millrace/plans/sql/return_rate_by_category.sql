, cat_orders AS (
    SELECT DISTINCT coalesce(lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')), 'unknown') AS category, l.order_id
    FROM order_items_priced l LEFT JOIN current_products p ON l.product_id = p.product_id
),
returned AS (SELECT DISTINCT order_id FROM returns_matched WHERE NOT is_orphaned)
SELECT c.category, CAST(count(*) AS BIGINT) AS orders, CAST(count(r.order_id) AS BIGINT) AS returned_orders,
       CAST(count(r.order_id) AS DOUBLE) / count(*) AS return_rate
FROM cat_orders c LEFT JOIN returned r ON c.order_id = r.order_id
GROUP BY c.category
