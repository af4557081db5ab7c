WITH created AS (
    SELECT store_id, order_id, event_ts AS ordered_at, total_minor FROM order_events WHERE topic = 'orders/create'
    QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY event_ts, event_id, received_at) = 1
)
SELECT c.*, payment_id, event_ts AS paid_at, payment_id IS NOT NULL AS paid_in_time
FROM created c LEFT JOIN (
    SELECT * FROM gateway_events WHERE topic IN ('payment.captured', 'order.paid') AND payment_id IS NOT NULL
) g ON g.store_id = c.store_id AND g.order_id = c.order_id
    AND event_ts BETWEEN ordered_at AND ordered_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY c.store_id, c.order_id ORDER BY event_ts, payment_id) = 1
