, numbered_lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_item_id, order_id, product_id, quantity, unit_price, discount, landed_at) AS copy
    FROM order_lines
), reasons AS (
    SELECT CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS landed_month,
           CASE WHEN copy > 1 THEN 'repeated_row'
                WHEN quantity IS NULL OR unit_price IS NULL THEN 'missing_value'
                WHEN NOT EXISTS (SELECT 1 FROM current_products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
                WHEN quantity <= 0 THEN 'nonpositive_quantity'
                WHEN unit_price <= 0 THEN 'nonpositive_price'
                WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'unknown_order'
                WHEN discount IS NULL THEN 'missing_discount'
                ELSE 'reported' END AS reason,
           abs(quantity * unit_price) AS gross, quantity * unit_price * (1 - discount) AS net
    FROM numbered_lines l
)
SELECT landed_month, reason, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(gross), 0) AS DOUBLE) AS gross_amount,
       CAST(coalesce(sum(net) FILTER (WHERE reason = 'reported'), 0) AS DOUBLE) AS net_amount
FROM reasons GROUP BY 1, 2
