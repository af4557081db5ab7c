WITH former AS (
    SELECT unhex(rpad(hex('dummy-old'), 128, '0'))::BIT AS bits
), judged AS (
    SELECT delivery_id, d.store_id, feed, d.topic, d.event_id, d.received_at, entity,
        if(entity = 'unhandled', 'unhandled_topic', r.reason) AS flaw,
        if(verdict = 'valid', flaw, 'bad_signature') AS old_reason,
        if(verdict = 'invalid' AND lower(signature) = sha256(xor(bits, unhex(repeat('5c', 64))::BIT)::BLOB
            || unhex(sha256(xor(bits, unhex(repeat('36', 64))::BIT)::BLOB || encode(body)))),
            flaw, old_reason) AS new_reason
    FROM former, checked_deliveries d LEFT JOIN judged_documents r ON r.landed_id = delivery_id AND r.kind = entity
), stored AS (
    SELECT store_id, event_id, 'order' AS entity FROM order_events
    UNION SELECT store_id, event_id, 'fulfillment' FROM fulfillment_events
    UNION SELECT store_id, event_id, unnest(['payment', 'refund', 'payout']) FROM gateway_events
)
SELECT delivery_id, store_id, feed, topic, event_id, old_reason, new_reason AS reason,
    CASE WHEN new_reason IS NOT NULL THEN 'rejected'
        WHEN stored.entity IS NOT NULL OR row_number() OVER (
            PARTITION BY store_id, feed, event_id, new_reason
            ORDER BY old_reason IS NOT NULL, received_at, delivery_id) > 1 THEN 'duplicate'
        ELSE 'recovered' END AS outcome
FROM judged LEFT JOIN stored USING (store_id, event_id, entity)
QUALIFY old_reason IS NOT NULL
