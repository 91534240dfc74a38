SELECT payment_id, order_id, payment_date_raw, settle_date_raw, amount, payment_method, landed_at, payment_date,
       settle_date, is_valid_settlement_sequence, settlement_lag_days
FROM payments_validated
