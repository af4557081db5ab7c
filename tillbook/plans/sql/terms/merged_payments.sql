SELECT loaded, store_id, payment_id, status, min(event_ts) AS event_ts,
    first(amount_minor ORDER BY place) AS amount_minor, first(pay_method ORDER BY place) AS pay_method,
    first(order_ref ORDER BY place) AS order_ref,
    arg_max(order_id, place) AS order_id, arg_max(fee_minor, place) AS fee_minor,
    arg_max(settlement_id, place) AS settlement_id
FROM merged_gateway_events WHERE payment_id IS NOT NULL AND status IN ('captured', 'failed')
GROUP BY loaded, store_id, payment_id, status
QUALIFY status = min(status) OVER (PARTITION BY loaded, store_id, payment_id)
