, matched AS (
    SELECT o.order_id, o.customer_id, o.order_date, v.loyalty_tier,
           row_number() OVER (PARTITION BY o.order_id ORDER BY v.valid_from DESC NULLS LAST, v.extract_id DESC NULLS LAST) AS rn
    FROM orders_latest o
    LEFT JOIN customers_scd2 v ON v.customer_id = o.customer_id AND v.valid_from <= o.order_date
                               AND (v.is_current OR o.order_date < v.valid_to)
)
SELECT m.order_id, m.customer_id, m.order_date, m.loyalty_tier AS tier_at_order, c.loyalty_tier AS current_tier
FROM matched m LEFT JOIN current_customers c ON m.customer_id = c.customer_id
WHERE m.rn = 1
