, keyed AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email, customer_id
    FROM current_customers WHERE email IS NOT NULL
)
SELECT normalized_email, CAST(count(*) AS BIGINT) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM keyed GROUP BY normalized_email HAVING count(*) >= 2
