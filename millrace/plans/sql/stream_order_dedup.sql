SELECT DISTINCT order_id, customer_id, store_id, order_date, status, channel, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM shop_orders
