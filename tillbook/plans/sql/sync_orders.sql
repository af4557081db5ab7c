SELECT * EXCLUDE (landed_id, topic_rank) FROM landed_order_events WHERE topic = 'pull'
