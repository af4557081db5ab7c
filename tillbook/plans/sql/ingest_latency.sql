WITH delays AS (
    SELECT store_id, topic, min(epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay
    FROM (
        SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM fulfillment_events
        UNION ALL BY NAME SELECT * FROM gateway_events
    ) WHERE topic <> 'pull' GROUP BY store_id, topic, event_id
)
SELECT store_id, topic, count(*) AS events, median(delay) AS median_seconds, quantile_cont(delay, 0.95) AS p95_seconds,
    max(delay) AS max_seconds, count(*) FILTER (delay <= 10) / count(*) AS within_target_rate
FROM delays GROUP BY ALL
