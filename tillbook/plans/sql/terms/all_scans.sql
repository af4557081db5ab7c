SELECT *, list_position(
    ['unknown', 'picked_up', 'in_transit', 'out_for_delivery', 'attempt_failed', 'delivered', 'returning', 'returned'],
    status) AS status_rank
FROM (
    SELECT DISTINCT store_id, t.shipping_partner, awb, event_ts, coalesce(c.status, 'unknown') AS status
    FROM tracking_scans t
    LEFT JOIN courier_codes c ON c.shipping_partner = t.shipping_partner AND c.code = upper(trim(t.code, ' '))
    WHERE event_ts IS NOT NULL
)
