SELECT store_id, order_id, created_at, cancelled_at IS NOT NULL AS cancelled, total_minor,
    coalesce(captured, 0)::BIGINT AS captured_minor, coalesce(fees, 0)::BIGINT AS fees_minor,
    coalesce(refunded, 0)::BIGINT AS refunds_minor, coalesce(freight, 0)::BIGINT AS freight_minor,
    captured_minor - fees_minor - refunds_minor - freight_minor AS net_minor
FROM latest_orders
LEFT JOIN (
    SELECT store_id, linked_order AS order_id, sum(amount_minor) AS captured, sum(fee_minor) AS fees
    FROM linked_captures GROUP BY 1, 2
) USING (store_id, order_id)
LEFT JOIN (
    SELECT store_id, linked_order AS order_id, sum(r.amount_minor) AS refunded
    FROM all_refunds r JOIN linked_captures USING (store_id, payment_id) GROUP BY 1, 2
) USING (store_id, order_id)
LEFT JOIN (
    SELECT store_id, linked_order AS order_id, sum(freight_minor) AS freight FROM linked_shipments GROUP BY 1, 2
) USING (store_id, order_id)
