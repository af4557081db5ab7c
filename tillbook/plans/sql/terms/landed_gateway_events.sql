SELECT landed_id, event_id, store_id, topic, event_ts, received_at,
    CASE WHEN kind IN ('payment', 'payments') THEN own_id WHEN kind = 'refund'
        THEN item ->> 'payment_id' END AS payment_id,
    CASE kind WHEN 'refund' THEN own_id END AS refund_id,
    CASE kind WHEN 'payout' THEN own_id ELSE item ->> 'settlement_id' END AS settlement_id,
    TRY_CAST(item ->> '$.notes.order_id' AS BIGINT) AS order_id, item ->> '$.notes.order_ref' AS order_ref,
    CASE kind WHEN 'payments' THEN item ->> 'status'
        WHEN 'payment' THEN if(topic = 'payment.failed', 'failed', 'captured') END AS status,
    item ->> 'method' AS pay_method, amount_minor, TRY_CAST(item ->> 'fee' AS BIGINT) AS fee_minor
FROM landed_records WHERE reason IS NULL AND kind IN ('payment', 'payments', 'refund', 'payout')
