SELECT order_item_id, order_id, product_id,
       CASE WHEN ((order_item_id * 7919 + 42) % 10000 + 10000) % 10000 < 200 THEN -quantity ELSE quantity END AS quantity,
       CASE WHEN ((order_item_id * 7919 + 43) % 10000 + 10000) % 10000 < 200 THEN -unit_price ELSE unit_price END AS unit_price,
       discount, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM (SELECT DISTINCT * FROM order_lines)
