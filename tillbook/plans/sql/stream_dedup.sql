SELECT delivery_id, store_id, feed, event_id, topic, received_at FROM (SELECT DISTINCT * FROM webhook_inbox)
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY store_id, feed, event_id ORDER BY received_at,
    delivery_id) = 1
