-- Failing rows of every declared test of the silver and gold tables.
, known AS (SELECT DISTINCT order_id FROM fct_orders),
found AS (
    SELECT 'gold.fct_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE order_id IS NULL) AS failing_rows FROM fct_orders
    UNION ALL SELECT 'gold.fct_orders', 'order_id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'gold.fct_orders', 'status', 'accepted_values', count(*) FROM fct_orders WHERE status NOT IN ('completed', 'cancelled', 'pending')
    UNION ALL SELECT 'gold.fct_orders', 'order_channel', 'accepted_values', count(*) FROM fct_orders WHERE order_channel NOT IN ('in_store', 'online')
    UNION ALL SELECT 'gold.fct_order_items', 'order_item_id', 'not_null', count(*) FROM order_items_priced WHERE order_item_id IS NULL
    UNION ALL SELECT 'gold.fct_order_items', 'order_item_id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_items_priced WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)
    UNION ALL SELECT 'gold.fct_order_items', 'order_id', 'relationships', count(*) FROM order_items_priced i ANTI JOIN known k ON i.order_id = k.order_id WHERE i.order_id IS NOT NULL
    UNION ALL SELECT 'silver.customers_scd2', 'loyalty_tier', 'accepted_values', count(*) FROM customers_scd2 WHERE loyalty_tier NOT IN ('bronze', 'silver', 'gold', 'platinum')
    UNION ALL SELECT 'silver.payments_validated', 'payment_method', 'accepted_values', count(*) FROM payments_validated WHERE payment_method NOT IN ('card', 'paypal', 'gift_card', 'bank_transfer')
    UNION ALL SELECT 'silver.payments_validated', 'order_id', 'relationships', count(*) FROM payments_validated p ANTI JOIN known k ON p.order_id = k.order_id WHERE p.order_id IS NOT NULL
    UNION ALL SELECT 'silver.returns_matched', 'reason', 'accepted_values', count(*) FROM returns_matched WHERE reason NOT IN ('defective', 'wrong_item', 'changed_mind', 'damaged_in_transit')
    UNION ALL SELECT 'silver.returns_matched', 'order_id', 'relationships', count(*) FROM returns_matched r ANTI JOIN known k ON r.order_id = k.order_id WHERE r.order_id IS NOT NULL
)
SELECT table_name, column_name, test, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM found
