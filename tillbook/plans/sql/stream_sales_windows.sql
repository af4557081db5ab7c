SELECT store_id, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start,
    to_timestamp(floor(epoch(event_ts) / 3600) * 3600 + 3600) AS window_end, count(*) AS orders,
    coalesce(sum(total_minor), 0)::BIGINT AS sales_minor
FROM (
    SELECT * FROM order_events WHERE topic = 'orders/create' AND received_at <= event_ts + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY received_at, event_id) = 1
) GROUP BY ALL
