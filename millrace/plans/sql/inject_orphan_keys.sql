SELECT order_item_id, order_id,
       CASE WHEN ((order_item_id * 7919 + 42) % 10000 + 10000) % 10000 < 200 THEN -1 ELSE product_id END AS product_id,
       quantity, unit_price, discount, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM (SELECT DISTINCT * FROM order_lines)
