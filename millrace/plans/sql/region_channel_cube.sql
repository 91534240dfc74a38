, keyed AS (
    SELECT coalesce(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), 'unknown') AS region,
           lower(regexp_replace(order_channel, '^\s+|\s+$', '', 'g')) AS order_channel, order_net_amount
    FROM order_totals
)
SELECT region, order_channel, grouping(region) = 1 AS region_total, grouping(order_channel) = 1 AS channel_total,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_net_amount) AS DOUBLE) AS net_amount
FROM keyed GROUP BY CUBE (region, order_channel)
