, cust AS (SELECT customer_id AS k, extract_id, first_name, last_name, email, loyalty_tier FROM customer_picked),
cust_ids AS (SELECT extract_id, lag(extract_id) OVER (ORDER BY extract_id) AS prev_id FROM (SELECT DISTINCT extract_id FROM cust)),
cust_pairs AS (
    SELECT coalesce(n.extract_id, i2.extract_id) AS extract_id, n.k AS new_k, o.k AS old_k,
           n.first_name AS nf, o.first_name AS of_, n.last_name AS nl, o.last_name AS ol,
           n.email AS ne, o.email AS oe, n.loyalty_tier AS nt, o.loyalty_tier AS ot
    FROM (SELECT c.* FROM cust c JOIN cust_ids i ON c.extract_id = i.extract_id WHERE i.prev_id IS NOT NULL) n
    FULL OUTER JOIN (SELECT c.*, i.extract_id AS next_id FROM cust c JOIN cust_ids i ON c.extract_id = i.prev_id) o
        ON n.k = o.k AND n.extract_id = o.next_id
    LEFT JOIN cust_ids i2 ON i2.prev_id = o.extract_id
),
cust_agg AS (
    SELECT extract_id,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NULL) AS appeared,
           count(*) FILTER (WHERE old_k IS NOT NULL AND new_k IS NULL) AS vanished,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND nf IS DISTINCT FROM of_) AS c1,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND nl IS DISTINCT FROM ol) AS c2,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND ne IS DISTINCT FROM oe) AS c3,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND nt IS DISTINCT FROM ot) AS c4
    FROM cust_pairs GROUP BY extract_id
),
prod AS (SELECT product_id AS k, extract_id, product_name, category, unit_price FROM product_picked),
prod_ids AS (SELECT extract_id, lag(extract_id) OVER (ORDER BY extract_id) AS prev_id FROM (SELECT DISTINCT extract_id FROM prod)),
prod_pairs AS (
    SELECT coalesce(n.extract_id, i2.extract_id) AS extract_id, n.k AS new_k, o.k AS old_k,
           n.product_name AS nn, o.product_name AS on_, n.category AS nc, o.category AS oc,
           n.unit_price AS np, o.unit_price AS op
    FROM (SELECT p.* FROM prod p JOIN prod_ids i ON p.extract_id = i.extract_id WHERE i.prev_id IS NOT NULL) n
    FULL OUTER JOIN (SELECT p.*, i.extract_id AS next_id FROM prod p JOIN prod_ids i ON p.extract_id = i.prev_id) o
        ON n.k = o.k AND n.extract_id = o.next_id
    LEFT JOIN prod_ids i2 ON i2.prev_id = o.extract_id
),
prod_agg AS (
    SELECT extract_id,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NULL) AS appeared,
           count(*) FILTER (WHERE old_k IS NOT NULL AND new_k IS NULL) AS vanished,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND nn IS DISTINCT FROM on_) AS c1,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND nc IS DISTINCT FROM oc) AS c2,
           count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND np IS DISTINCT FROM op) AS c3
    FROM prod_pairs GROUP BY extract_id
)
SELECT 'customers' AS entity, CAST(extract_id AS INTEGER) AS extract_id, a.attribute, CAST(a.changed AS BIGINT) AS changed_keys,
       CAST(appeared AS BIGINT) AS appeared_keys, CAST(vanished AS BIGINT) AS vanished_keys
FROM cust_agg, (VALUES ('first_name'), ('last_name'), ('email'), ('loyalty_tier')) v(attribute_name),
     LATERAL (SELECT v.attribute_name AS attribute,
                     CASE v.attribute_name WHEN 'first_name' THEN c1 WHEN 'last_name' THEN c2 WHEN 'email' THEN c3 ELSE c4 END AS changed) a
UNION ALL
SELECT 'products', CAST(extract_id AS INTEGER), a.attribute, CAST(a.changed AS BIGINT), CAST(appeared AS BIGINT), CAST(vanished AS BIGINT)
FROM prod_agg, (VALUES ('product_name'), ('category'), ('unit_price')) v(attribute_name),
     LATERAL (SELECT v.attribute_name AS attribute,
                     CASE v.attribute_name WHEN 'product_name' THEN c1 WHEN 'category' THEN c2 ELSE c3 END AS changed) a
