SELECT payment_id, payment_date,
       CASE WHEN ((payment_id * 7919 + 42) % 10000 + 10000) % 10000 < 500 AND payment_date IS NOT NULL
            THEN payment_date - to_days(CAST(1 + (payment_id % 3 + 3) % 3 AS INTEGER)) ELSE settle_date END AS settle_date
FROM payments_validated
