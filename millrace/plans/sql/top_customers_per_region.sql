, per AS (
    SELECT coalesce(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), 'unknown') AS region, customer_id,
           sum(order_net_amount) AS net_amount, first(customer_name) AS customer_name
    FROM order_totals GROUP BY 1, 2
),
ranked AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY net_amount DESC) AS rank FROM per)
SELECT region, customer_id, customer_name, CAST(net_amount AS DOUBLE) AS net_amount, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3
