SELECT store_id, refund_id, payment_id, amount_minor, event_ts
FROM gateway_events WHERE topic = 'refund.created' AND refund_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, refund_id ORDER BY event_ts, event_id, received_at) = 1
