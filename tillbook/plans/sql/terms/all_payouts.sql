SELECT store_id, settlement_id, amount_minor, event_ts
FROM gateway_events WHERE topic = 'settlement.processed' AND settlement_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, settlement_id ORDER BY event_ts, event_id, received_at) = 1
