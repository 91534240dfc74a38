SELECT CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_lines,
       CAST(count(*) FILTER (WHERE is_valid IS NULL) AS BIGINT) AS unknown_lines,
       CAST(count(*) AS BIGINT) AS total_lines
FROM order_items_validated
