WITH mentions AS (
    SELECT store_id, 'order' AS entity, order_id::VARCHAR AS entity_id, topic, received_at,
        topic IN ('orders/create', 'orders/updated', 'orders/cancelled') AS pushed
    FROM (SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM landed_order_events)
    UNION ALL
    SELECT store_id, 'payment', payment_id, topic, received_at,
        topic IN ('payment.captured', 'payment.failed', 'order.paid')
    FROM (SELECT * FROM gateway_events UNION ALL BY NAME SELECT * FROM landed_gateway_events)
)
SELECT store_id, entity, entity_id, min(received_at) FILTER (topic = 'pull') AS first_pulled_at
FROM mentions WHERE entity_id IS NOT NULL
GROUP BY ALL HAVING bool_or(topic = 'pull') AND NOT bool_or(pushed)
