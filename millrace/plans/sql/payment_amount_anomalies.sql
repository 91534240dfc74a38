, p AS (
    SELECT payment_id, coalesce(lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')), 'unknown') AS method, amount
    FROM payments_validated WHERE amount IS NOT NULL
),
s AS (SELECT method, avg(amount) AS mean, stddev_pop(amount) AS std FROM p GROUP BY method)
SELECT p.payment_id, p.method, p.amount, CAST((p.amount - s.mean) / s.std AS DOUBLE) AS z_score
FROM p JOIN s ON p.method = s.method
WHERE s.std > 0 AND abs((p.amount - s.mean) / s.std) > 3
