-- The gateway log after loading the webhooks, the pulls or both, as told by `loaded`.
SELECT *, row_number() OVER (ORDER BY event_ts, event_id, received_at, landed_id NULLS FIRST) AS place
FROM (
    SELECT *, unnest(['webhooks', 'pulls', 'both']) AS loaded FROM gateway_events
    UNION ALL BY NAME
    SELECT *, unnest([if(topic = 'pull', 'pulls', 'webhooks'), 'both']) AS loaded FROM landed_gateway_events
)
