SELECT store_id, payment_id, status, event_ts, amount_minor, pay_method, order_ref,
    last_value(order_id IGNORE NULLS) OVER reports AS order_id,
    last_value(fee_minor IGNORE NULLS) OVER reports AS fee_minor,
    last_value(settlement_id IGNORE NULLS) OVER reports AS settlement_id
FROM gateway_events
WHERE payment_id IS NOT NULL AND status IN ('captured', 'failed')
WINDOW reports AS (
    PARTITION BY store_id, payment_id, status ORDER BY event_ts, event_id, received_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (PARTITION BY store_id, payment_id ORDER BY status, event_ts, event_id, received_at) = 1
