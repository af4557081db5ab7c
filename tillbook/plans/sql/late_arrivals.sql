WITH firsts AS (
    SELECT *, (epoch_us(received_at) - epoch_us(event_ts)) / 3.6e9 AS delay FROM order_events
    QUALIFY row_number() OVER (PARTITION BY store_id, event_id ORDER BY received_at) = 1
)
SELECT store_id, timezone(coalesce(tz, 'UTC'), created_at)::DATE AS business_date, count(*) AS late_events,
    count(DISTINCT order_id) AS orders, max(delay) AS max_delay_hours, max(received_at) AS last_received_at
FROM firsts LEFT JOIN stores USING (store_id) WHERE delay > 2 GROUP BY ALL
