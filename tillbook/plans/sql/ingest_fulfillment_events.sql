SELECT landed_id AS delivery_id, * EXCLUDE (landed_id) FROM landed_fulfillment_events
