SELECT order_id, customer_id, customer_name, current_loyalty_tier, store_id, store_name, region, order_date, status,
       order_channel, store_channel, valid_item_count, order_gross_amount, order_net_amount, payment_amount,
       is_valid_settlement_sequence, settlement_lag_days, return_count, total_refund_amount
FROM fct_orders
