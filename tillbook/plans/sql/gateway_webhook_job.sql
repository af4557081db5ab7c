SELECT store_id, 'payment' AS entity, payment_id AS entity_id, status, event_ts, amount_minor, order_id, fee_minor,
    settlement_id
FROM merged_payments WHERE loaded = 'webhooks'
UNION ALL BY NAME
SELECT store_id, 'refund' AS entity, refund_id AS entity_id, event_ts, amount_minor, payment_id AS refunded_payment_id
FROM merged_refunds
UNION ALL BY NAME
SELECT store_id, 'payout' AS entity, settlement_id AS entity_id, event_ts, amount_minor
FROM merged_gateway_events WHERE loaded = 'webhooks' AND topic = 'settlement.processed' AND settlement_id IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY store_id, settlement_id)
