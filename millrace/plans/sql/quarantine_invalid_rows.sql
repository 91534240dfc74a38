, known_orders AS (SELECT DISTINCT order_id FROM shop_orders),
reasons AS (
    SELECT 'order_items' AS table_name, order_item_id AS row_id, 'negative_quantity' AS reason FROM order_items_validated WHERE is_negative_quantity
    UNION ALL SELECT 'order_items', order_item_id, 'negative_price' FROM order_items_validated WHERE is_negative_price
    UNION ALL SELECT 'order_items', order_item_id, 'orphaned_product' FROM order_items_validated WHERE is_orphaned_product
    UNION ALL SELECT 'order_items', order_item_id, 'unknown_order' FROM order_items_validated
              WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM known_orders)
    UNION ALL SELECT 'order_items', order_item_id, 'null_measure' FROM order_items_validated WHERE quantity IS NULL OR unit_price IS NULL
    UNION ALL SELECT 'payments', payment_id, 'settled_before_payment' FROM payments_validated WHERE NOT is_valid_settlement_sequence
    UNION ALL SELECT 'payments', payment_id, 'nonpositive_amount' FROM payments_validated WHERE amount <= 0
    UNION ALL SELECT 'payments', payment_id, 'unparsed_date' FROM payments_validated WHERE payment_date IS NULL OR settle_date IS NULL
    UNION ALL SELECT 'returns', return_id, 'orphaned_order' FROM returns_matched WHERE is_orphaned
)
SELECT DISTINCT table_name, row_id, reason FROM reasons
