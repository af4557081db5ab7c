SELECT store_id, shipping_partner, awb, shipped_at, status, last_scan_at, delivered_at, failed_attempts
FROM tracked_shipments
