SELECT store_id, order_id, order_ref, customer_id, created_at, total_minor, cancelled_at, event_ts,
    CASE WHEN is_new THEN 'inserted' WHEN landed_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM merged_orders WHERE loaded = 'pulls'
