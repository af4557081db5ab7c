WITH states AS (
    SELECT store_id, order_id, event_ts, total_minor, cancelled_at IS NOT NULL AS cancelled FROM ranked_order_events
    QUALIFY row_number() OVER (
        PARTITION BY store_id, order_id, event_ts ORDER BY topic_rank DESC, event_id DESC, received_at DESC) = 1
), changes AS (
    SELECT * FROM states WINDOW history AS (PARTITION BY store_id, order_id ORDER BY event_ts)
    QUALIFY cancelled IS DISTINCT FROM lag(cancelled) OVER history
        OR total_minor IS DISTINCT FROM lag(total_minor) OVER history
)
SELECT store_id, order_id, (row_number() OVER history)::INT AS version_no, total_minor, cancelled,
    event_ts AS valid_from, lead(event_ts) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY store_id, order_id ORDER BY event_ts)
