SELECT store_id, refund_id, payment_id, amount_minor, event_ts FROM landed_gateway_events WHERE topic = 'refund.created'
QUALIFY row_number() OVER (PARTITION BY store_id, refund_id ORDER BY event_ts, event_id, received_at, landed_id) = 1
