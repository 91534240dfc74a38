, extracts AS (SELECT DISTINCT extract_id FROM customer_hashed),
first_seen AS (SELECT customer_id, min(extract_id) AS first_extract FROM customer_hashed GROUP BY customer_id),
grid AS (SELECT f.customer_id, e.extract_id FROM first_seen f JOIN extracts e ON e.extract_id >= f.first_extract),
classified AS (
    SELECT g.extract_id, g.customer_id, h.scd_hash,
           (SELECT p.scd_hash FROM customer_hashed p WHERE p.customer_id = g.customer_id AND p.extract_id < g.extract_id
            ORDER BY p.extract_id DESC LIMIT 1) AS open_hash,
           g.extract_id = (SELECT first_extract FROM first_seen f WHERE f.customer_id = g.customer_id) AS is_first
    FROM grid g LEFT JOIN customer_hashed h ON h.customer_id = g.customer_id AND h.extract_id = g.extract_id
)
SELECT CAST(extract_id AS INTEGER) AS extract_id, customer_id,
       CASE WHEN scd_hash IS NULL THEN 'absent' WHEN is_first THEN 'new'
            WHEN scd_hash = open_hash THEN 'unchanged' ELSE 'changed' END AS change_type
FROM classified
