WITH reports AS (
    SELECT *, to_timestamp((floor(epoch(event_ts) / 1800) - unnest([0, 1, 2, 3])) * 1800) AS window_start
    FROM gateway_events
    WHERE payment_id IS NOT NULL AND pay_method IS NOT NULL
        AND topic IN ('payment.failed', 'payment.captured', 'order.paid')
)
SELECT pay_method, window_start, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    failures / attempts AS failure_rate, failures >= 5 AND failure_rate > 0.5 AS alert
FROM (
    SELECT pay_method, window_start, store_id, payment_id, bool_and(topic = 'payment.failed') AS failed
    FROM reports GROUP BY ALL
) GROUP BY 1, 2
