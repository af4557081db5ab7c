SELECT store_id, fulfillment_id, order_id, status, awb, event_ts,
    bool_and(landed_id IS NOT NULL) OVER fulfillment AS is_new
FROM (SELECT * FROM fulfillment_events UNION ALL BY NAME SELECT * FROM landed_fulfillment_events)
WINDOW fulfillment AS (PARTITION BY store_id, fulfillment_id)
QUALIFY row_number() OVER (
    fulfillment
    ORDER BY event_ts DESC, topic <> 'fulfillments/create' DESC, event_id DESC, received_at DESC,
        landed_id NULLS FIRST) = 1
