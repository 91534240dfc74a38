SELECT return_id, order_id, return_date_raw, refund_amount, reason, landed_at, return_date, is_orphaned FROM returns_matched
