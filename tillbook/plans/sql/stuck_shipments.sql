WITH changes AS (
    SELECT * FROM all_scans WHERE status <> 'unknown' AND event_ts <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY store_id, shipping_partner, awb ORDER BY event_ts, status_rank)
), last_change AS (
    SELECT store_id, shipping_partner, awb, last(status ORDER BY event_ts, status_rank) AS reached,
        max(event_ts) AS since
    FROM changes GROUP BY ALL
)
SELECT store_id, shipping_partner, awb, coalesce(reached, 'booked') AS status,
    coalesce(since, shipped_at) AS status_since,
    (epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(status_since)) / 3.6e9 AS idle_hours,
    linked_order AS order_id, order_total_minor
FROM linked_shipments LEFT JOIN last_change USING (store_id, shipping_partner, awb)
WHERE status NOT IN ('delivered', 'returned') AND idle_hours > 72
