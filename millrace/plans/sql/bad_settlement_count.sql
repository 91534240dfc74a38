SELECT CAST(count(*) FILTER (WHERE NOT is_valid_settlement_sequence) AS BIGINT) AS early_settlements,
       CAST(count(*) FILTER (WHERE is_valid_settlement_sequence IS NULL) AS BIGINT) AS unchecked_payments,
       CAST(count(*) AS BIGINT) AS total_payments
FROM payments_validated
