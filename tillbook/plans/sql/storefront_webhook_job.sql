SELECT store_id, order_id, order_ref, customer_id, created_at, total_minor, cancelled_at, event_ts, is_new
FROM merged_orders WHERE loaded = 'webhooks'
