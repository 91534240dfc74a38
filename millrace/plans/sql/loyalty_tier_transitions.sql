, tiers AS (
    SELECT customer_id, extract_id, coalesce(lower(regexp_replace(loyalty_tier, '^\s+|\s+$', '', 'g')), 'none') AS tier
    FROM customers_scd2
),
pairs AS (SELECT lag(tier) OVER (PARTITION BY customer_id ORDER BY extract_id) AS from_tier, tier AS to_tier FROM tiers)
SELECT from_tier, to_tier, CAST(count(*) AS BIGINT) AS transitions FROM pairs WHERE from_tier IS NOT NULL GROUP BY 1, 2
