SELECT store_id, settlement_id, amount_minor, event_ts FROM landed_gateway_events WHERE topic = 'settlement.processed'
QUALIFY row_number() OVER (PARTITION BY store_id, settlement_id ORDER BY event_ts, event_id, received_at, landed_id) = 1
