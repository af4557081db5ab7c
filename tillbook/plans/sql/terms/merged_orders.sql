-- The orders table after loading the webhooks, the pulls or both, as told by `loaded`.
SELECT *, bool_and(landed_id IS NOT NULL) OVER (PARTITION BY loaded, store_id, order_id) AS is_new
FROM (
    SELECT *, unnest(['webhooks', 'pulls', 'both']) AS loaded FROM ranked_order_events
    UNION ALL BY NAME
    SELECT *, unnest([if(topic = 'pull', 'pulls', 'webhooks'), 'both']) AS loaded FROM landed_order_events
)
QUALIFY row_number() OVER (
    PARTITION BY loaded, store_id, order_id
    ORDER BY event_ts DESC, topic_rank DESC, event_id DESC, received_at DESC, landed_id NULLS FIRST) = 1
