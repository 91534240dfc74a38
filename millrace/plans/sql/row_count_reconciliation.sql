SELECT s.n AS source_rows, f.n AS fact_rows, s.n = f.n AS counts_match
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM orders_enriched) s,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM fct_orders) f
