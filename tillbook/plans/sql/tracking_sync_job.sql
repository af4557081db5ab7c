SELECT store_id, shipping_partner, awb, event_ts, status, min(fetched_at) AS first_seen_at, bool_and(landed) AS is_new
FROM scan_sightings GROUP BY ALL
