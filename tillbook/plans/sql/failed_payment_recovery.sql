WITH tried AS (
    SELECT store_id, linked_order AS order_id, first(status ORDER BY event_ts, payment_id) AS first_status,
        first(pay_method ORDER BY event_ts, payment_id) AS first_method,
        first(pay_method ORDER BY event_ts, payment_id) FILTER (status = 'captured') AS paid_method,
        (epoch_us(min(event_ts) FILTER (status = 'captured')) - epoch_us(min(event_ts))) / 3.6e9 AS waited
    FROM linked_payments GROUP BY 1, 2
)
SELECT store_id, first_method AS pay_method, count(*) AS failed_orders, count(*) FILTER (waited <= 24) AS recovered,
    count(*) FILTER (waited <= 24 AND first_method <> paid_method) AS switched_method,
    recovered / failed_orders AS recovery_rate,
        coalesce(sum(total_minor) FILTER (waited IS NULL), 0)::BIGINT AS lost_minor
FROM tried JOIN latest_orders USING (store_id, order_id) WHERE first_status = 'failed' GROUP BY 1, 2
