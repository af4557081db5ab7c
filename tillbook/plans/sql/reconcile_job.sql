SELECT store_id, check_name, status, count(*) AS findings, coalesce(sum(amount), 0)::BIGINT AS amount_minor
FROM (
    SELECT store_id, 'payments' AS check_name, status, difference_minor AS amount FROM payment_findings
    UNION ALL SELECT store_id, 'refunds', status, refunded_minor FROM refund_findings
    UNION ALL SELECT store_id, 'settlements', status, difference_minor FROM settlement_findings
    UNION ALL SELECT store_id, 'shipments', status, freight_minor FROM shipment_findings
) GROUP BY ALL
