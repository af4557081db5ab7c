SELECT landed_id AS delivery_id, * EXCLUDE (landed_id, refund_id)
FROM landed_gateway_events WHERE topic IN ('payment.captured', 'payment.failed', 'order.paid')
