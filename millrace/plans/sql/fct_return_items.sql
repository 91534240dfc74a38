, return_item_rows AS (
    SELECT l.*, r.order_id, r.refund_amount AS whole_refund, v.product_id, v.quantity AS sold, l.quantity * v.unit_price AS value,
           coalesce(NOT r.is_orphaned AND v.is_valid AND v.order_id = r.order_id AND l.quantity > 0, false) AS is_valid
    FROM (SELECT DISTINCT * FROM return_lines) l
    LEFT JOIN returns_matched r ON l.return_id = r.return_id
    LEFT JOIN order_items_validated v ON l.order_item_id = v.order_item_id
), fct_return_items AS (
    SELECT return_line_id, return_id, order_item_id, order_id, product_id, quantity, is_valid,
           is_valid AND sum(quantity) FILTER (WHERE is_valid) OVER (PARTITION BY order_item_id) > sold AS is_over_returned,
           CASE WHEN is_valid THEN whole_refund * value / sum(value) FILTER (WHERE is_valid) OVER (PARTITION BY return_id)
           END AS refund_amount
    FROM return_item_rows
)
SELECT * FROM fct_return_items
