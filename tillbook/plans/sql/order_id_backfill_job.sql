SELECT store_id, source, record_id, order_ref, coalesce(r.order_id, only_order) AS order_id,
    CASE WHEN r.order_id IS NOT NULL THEN 'present' WHEN users = 1 THEN 'filled' WHEN users > 1 THEN 'ambiguous'
        ELSE 'unmatched' END AS outcome
FROM (
    SELECT store_id, 'payment' AS source, payment_id AS record_id, order_ref, order_id FROM all_payments
    UNION ALL SELECT store_id, shipping_partner, awb, order_ref, order_id FROM shipments
) r LEFT JOIN order_references USING (store_id, order_ref)
