SELECT landed_id AS delivery_id, * EXCLUDE (landed_id, topic_rank) FROM landed_order_events WHERE topic <> 'pull'
