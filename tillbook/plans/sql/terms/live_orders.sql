SELECT * FROM latest_orders WHERE cancelled_at IS NULL
