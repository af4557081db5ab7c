WITH known AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, event_id, received_at) AS place
    FROM gateway_events WHERE received_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
), captured AS (
    SELECT store_id, min(event_ts) AS captured_at, arg_max(settlement_id, place) AS settlement_id,
        coalesce(first(amount_minor ORDER BY place), 0) - coalesce(arg_max(fee_minor, place), 0) AS net,
        (epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(min(event_ts))) / 86400e6 AS age
    FROM known WHERE status = 'captured' AND payment_id IS NOT NULL GROUP BY store_id, payment_id
)
SELECT store_id, if(settlement_id IS NULL, 'unassigned', 'awaiting_payout') AS reason,
    CASE WHEN age < 3 THEN 'under_3d' WHEN age < 7 THEN 'under_7d' WHEN age < 30 THEN 'under_30d' ELSE 'older' END
        AS age_bucket,
    count(*) AS captures, sum(net)::BIGINT AS net_minor, min(captured_at) AS oldest_at
FROM captured ANTI JOIN (SELECT * FROM known WHERE topic = 'settlement.processed') USING (store_id, settlement_id)
GROUP BY ALL
