SELECT * EXCLUDE (landed_id, refund_id) FROM landed_gateway_events WHERE topic = 'pull'
