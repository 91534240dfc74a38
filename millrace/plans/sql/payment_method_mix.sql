SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       coalesce(lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')), 'unknown') AS method,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DOUBLE) AS amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_payments,
       CAST(count(*) FILTER (WHERE NOT is_valid_settlement_sequence) AS BIGINT) AS early_settlements
FROM payments_validated GROUP BY payment_month, method
