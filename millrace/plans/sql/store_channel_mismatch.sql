SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE store_channel IS NOT NULL
            AND coalesce(lower(regexp_replace(order_channel, '^\s+|\s+$', '', 'g')), 'unknown')
                IS DISTINCT FROM coalesce(lower(regexp_replace(store_channel, '^\s+|\s+$', '', 'g')), 'unknown')) AS BIGINT) AS mismatched_orders,
       CAST(count(*) FILTER (WHERE store_channel IS NOT NULL
            AND coalesce(lower(regexp_replace(order_channel, '^\s+|\s+$', '', 'g')), 'unknown')
                IS DISTINCT FROM coalesce(lower(regexp_replace(store_channel, '^\s+|\s+$', '', 'g')), 'unknown')) AS DOUBLE) / count(*) AS mismatch_rate
FROM orders_enriched WHERE order_date IS NOT NULL
GROUP BY 1, 2
