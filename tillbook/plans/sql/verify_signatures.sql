SELECT delivery_id, store_id, feed, verdict FROM checked_deliveries
