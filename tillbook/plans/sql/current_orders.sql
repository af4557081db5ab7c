SELECT store_id, order_id, order_ref, customer_id, created_at, total_minor, cancelled_at, event_ts, topic,
    coalesce(len(line_items), 0)::INT AS line_count
FROM latest_orders
