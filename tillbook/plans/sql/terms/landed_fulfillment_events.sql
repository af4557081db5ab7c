SELECT landed_id, event_id, store_id, topic, event_ts, received_at, own_id::BIGINT AS fulfillment_id,
    TRY_CAST(doc ->> 'order_id' AS BIGINT) AS order_id, doc ->> 'status' AS status, doc ->> 'tracking_number' AS awb
FROM landed_records WHERE reason IS NULL AND kind = 'fulfillment'
