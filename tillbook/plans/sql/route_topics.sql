SELECT delivery_id, store_id, feed, topic, entity FROM checked_deliveries
