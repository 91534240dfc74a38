, priced_lines AS (
    SELECT l.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, l.quantity, l.unit_price,
           p.unit_price AS current_price, abs(l.unit_price - p.unit_price) / p.unit_price AS deviation,
           coalesce(abs(TRY_CAST(l.unit_price AS DECIMAL(24, 8)) - TRY_CAST(p.unit_price AS DECIMAL(24, 8)))
                    > TRY_CAST(p.unit_price AS DECIMAL(24, 8)) * 0.1,
                    abs(l.unit_price - p.unit_price) > 0.1 * p.unit_price) AS deviates
    FROM order_items_priced l
    JOIN current_products p ON l.product_id = p.product_id
    LEFT JOIN orders_latest o ON l.order_id = o.order_id
    WHERE isfinite(l.unit_price) AND isfinite(p.unit_price) AND p.unit_price > 0
)
SELECT product_id, order_month, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE deviates) AS BIGINT) AS deviating_lines,
       max(current_price) AS current_price, max(deviation) AS max_deviation,
       sum(quantity * unit_price) FILTER (WHERE deviates) AS charged_amount,
       sum(quantity * current_price) FILTER (WHERE deviates) AS list_amount
FROM priced_lines GROUP BY ALL HAVING count(*) FILTER (WHERE deviates) > 0
