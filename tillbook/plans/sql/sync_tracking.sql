SELECT store_id, shipping_partner, awb, event_ts, status, min(fetched_at) AS first_seen_at
FROM scan_sightings WHERE landed GROUP BY ALL
