SELECT * FROM merged_gateway_events WHERE loaded = 'both' AND topic = 'refund.created' AND refund_id IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY store_id, refund_id)
