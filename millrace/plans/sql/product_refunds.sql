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
, sold AS (
    SELECT product_id, sum(quantity) AS units, sum(net_amount) AS net FROM order_items_priced GROUP BY 1
), returned AS (
    SELECT product_id, sum(quantity) AS units, sum(refund_amount) AS refund FROM fct_return_items WHERE is_valid GROUP BY 1
), by_product AS (
    SELECT s.product_id, coalesce(lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')), 'unknown') AS category,
           s.units AS sold_units, coalesce(s.net, 0) AS net_amount, coalesce(r.units, 0) AS returned_units,
           coalesce(r.refund, 0) AS refund_amount
    FROM sold s LEFT JOIN current_products p ON s.product_id = p.product_id LEFT JOIN returned r ON s.product_id = r.product_id
    UNION ALL
    SELECT NULL, 'unassigned', 0, 0, 0, coalesce(sum(refund_amount), 0) FROM returns_matched
    WHERE NOT is_orphaned AND return_id NOT IN (SELECT return_id FROM fct_return_items WHERE is_valid)
)
SELECT product_id, category, CAST(sold_units AS BIGINT) AS sold_units, CAST(net_amount AS DOUBLE) AS net_amount,
       CAST(returned_units AS BIGINT) AS returned_units, CAST(refund_amount AS DOUBLE) AS refund_amount,
       CASE WHEN net_amount > 0 THEN refund_amount / net_amount END AS refund_share
FROM by_product
