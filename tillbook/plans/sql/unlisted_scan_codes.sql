SELECT shipping_partner, code, count(DISTINCT (store_id, awb)) AS parcels, min(event_ts) AS first_scan_at,
    max(event_ts) AS last_scan_at
FROM scan_sightings ANTI JOIN courier_codes USING (shipping_partner, code) GROUP BY ALL
