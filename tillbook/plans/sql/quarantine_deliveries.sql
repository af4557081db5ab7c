SELECT * FROM (
    SELECT delivery_id, d.store_id, feed, d.topic, d.received_at,
        CASE WHEN verdict <> 'valid' THEN 'bad_signature' WHEN entity = 'unhandled' THEN 'unhandled_topic'
            ELSE r.reason END AS reason,
        body
    FROM checked_deliveries d LEFT JOIN landed_records r ON r.landed_id = delivery_id AND r.kind = entity
) WHERE reason IS NOT NULL
