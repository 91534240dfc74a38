, gaps AS (
    SELECT coalesce(lower(regexp_replace(r.reason, '^\s+|\s+$', '', 'g')), 'unknown') AS reason,
           CAST(date_trunc('month', r.return_date) AS DATE) AS return_month,
           (epoch_us(r.return_date) - epoch_us(o.order_date)) / 86400000000.0 AS days
    FROM returns_matched r LEFT JOIN orders_latest o ON r.order_id = o.order_id
    WHERE NOT r.is_orphaned
)
SELECT reason, return_month, CAST(count(*) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE days > 60) AS BIGINT) AS breaches,
       CAST(count(*) FILTER (WHERE days IS NULL) AS BIGINT) AS unchecked,
       CAST(max(days) AS DOUBLE) AS max_days_after_order
FROM gaps GROUP BY 1, 2
