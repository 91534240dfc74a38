SELECT order_id, CAST(count(*) AS BIGINT) AS payment_count, CAST(sum(amount) AS DOUBLE) AS paid_amount,
       min(payment_date) AS first_payment_date,
       CASE WHEN count(*) FILTER (WHERE NOT is_valid_settlement_sequence) > 0 THEN false
            WHEN count(*) FILTER (WHERE is_valid_settlement_sequence) = count(*) THEN true END AS all_settled_in_sequence
FROM payments_validated GROUP BY order_id
