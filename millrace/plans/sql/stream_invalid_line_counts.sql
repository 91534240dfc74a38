SELECT CAST(landed_at AS DATE) AS landed_day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_lines,
       CAST(count(*) FILTER (WHERE is_valid IS NULL) AS BIGINT) AS unknown_lines
FROM order_items_validated GROUP BY 1
