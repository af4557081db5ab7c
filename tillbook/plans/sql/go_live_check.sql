SELECT store_id, coalesce(expected, 0) AS expected_feeds, coalesce(healthy, 0) AS healthy_feeds,
    coalesce(pushed, 0) AS webhook_orders, first_order_at,
    expected_feeds = 6 AND healthy_feeds = 6 AND webhook_orders > 0 AS ready
FROM stores
LEFT JOIN (
    SELECT store_id, count(*) AS expected, count(*) FILTER (health = 'healthy') AS healthy FROM judged_feeds
    GROUP BY ALL
) USING (store_id)
LEFT JOIN (
    SELECT store_id, count(DISTINCT order_id) AS pushed, min(received_at) AS first_order_at
    FROM order_events WHERE topic <> 'pull' AND received_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00' GROUP BY ALL
) USING (store_id)
