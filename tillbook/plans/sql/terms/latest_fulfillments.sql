SELECT * FROM fulfillment_events
QUALIFY row_number() OVER (
    PARTITION BY store_id, fulfillment_id
    ORDER BY event_ts DESC, topic <> 'fulfillments/create' DESC, event_id DESC, received_at DESC) = 1
