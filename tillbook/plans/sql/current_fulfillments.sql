SELECT store_id, fulfillment_id, order_id, status, awb, event_ts FROM latest_fulfillments
