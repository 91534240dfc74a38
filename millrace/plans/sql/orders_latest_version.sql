SELECT order_id, customer_id, store_id, order_date, status, channel, landed_at, versions FROM orders_latest
