, per AS (
    SELECT product_id, CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS landed_month,
           CAST(count(*) AS BIGINT) AS lines,
           CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS null_discounts,
           CAST(count(*) FILTER (WHERE (discount < 0 OR discount > 1) AND NOT (discount >= 5 AND discount <= 20 AND discount = floor(discount))) AS BIGINT) AS out_of_range_discounts,
           CAST(count(*) FILTER (WHERE discount >= 5 AND discount <= 20 AND discount = floor(discount)) AS BIGINT) AS percent_like_discounts
    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2
)
SELECT * FROM per WHERE null_discounts + out_of_range_discounts + percent_like_discounts > 0
