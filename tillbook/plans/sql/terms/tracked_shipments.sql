SELECT s.*, coalesce(last_status, 'booked') AS status, last_scan_at, delivered_at,
    coalesce(failures, 0) AS failed_attempts,
    CASE WHEN delivered_at >= shipped_at
        THEN (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 END AS transit_hours
FROM shipments s LEFT JOIN (
    SELECT store_id, shipping_partner, awb, last(status ORDER BY event_ts, status_rank) AS last_status,
        max(event_ts) AS last_scan_at, min(event_ts) FILTER (status = 'delivered') AS delivered_at,
        count(*) FILTER (status = 'attempt_failed') AS failures
    FROM all_scans GROUP BY ALL
) USING (store_id, shipping_partner, awb)
