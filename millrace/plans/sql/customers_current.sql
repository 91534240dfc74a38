SELECT customer_id, first_name, last_name, email, loyalty_tier, signup_date, updated_at, CAST(extract_id AS INTEGER) AS extract_id,
       scd_hash, valid_from
FROM current_customers
