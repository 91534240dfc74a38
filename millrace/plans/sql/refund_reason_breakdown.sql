, per AS (
    SELECT coalesce(lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')), 'unknown') AS reason, count(*) AS returns,
           coalesce(sum(refund_amount), 0) AS refund_amount
    FROM returns_matched WHERE NOT is_orphaned GROUP BY 1
)
SELECT reason, CAST(returns AS BIGINT) AS returns, CAST(refund_amount AS DOUBLE) AS refund_amount,
       CAST(returns AS DOUBLE) / sum(returns) OVER () AS share
FROM per
