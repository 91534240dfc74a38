SELECT customer_id, first_name, last_name,
       CASE WHEN ((customer_id * 7919 + 42) % 10000 + 10000) % 10000 < 300 THEN NULL ELSE email END AS email,
       signup_date,
       CASE WHEN ((customer_id * 7919 + 43) % 10000 + 10000) % 10000 < 800 THEN NULL ELSE loyalty_tier END AS loyalty_tier,
       updated_at, extract_id, extracted_at AT TIME ZONE 'UTC' AS extracted_at
FROM customer_extracts
