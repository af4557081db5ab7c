WITH due AS (
    SELECT store_id, linked_order AS order_id, coalesce(any_value(order_total_minor), 0) AS owed,
        min(delivered_at) AS delivered_at
    FROM linked_shipments JOIN tracked_shipments USING (store_id, shipping_partner, awb)
    WHERE status = 'delivered' AND linked_order IS NOT NULL GROUP BY ALL
), remitted AS (
    SELECT r.store_id, linked_order AS order_id, if(linked_order IS NULL, r.line_id, NULL) AS orphan, count(*) AS n,
        sum(collected_minor) AS collected, sum(fee_minor) AS fees
    FROM (SELECT DISTINCT * FROM cod_remittances) r LEFT JOIN linked_shipments s
        ON s.store_id = r.store_id AND s.shipping_partner = r.shipping_partner AND s.awb = upper(trim(r.awb, ' '))
    GROUP BY ALL
), sides AS (
    SELECT *, coalesce(collected, 0) - coalesce(owed, 0) AS difference
    FROM (SELECT * FROM due ANTI JOIN paid_orders USING (store_id, order_id))
    FULL JOIN remitted USING (store_id, order_id)
)
SELECT store_id, order_id, orphan AS line_id,
    CASE WHEN order_id IS NULL THEN 'orphan_line' WHEN owed IS NULL AND difference <> 0 THEN 'unexpected'
        WHEN n IS NULL THEN if(delivered_at < TIMESTAMPTZ '2024-04-17 00:00:00+00', 'overdue', 'pending')
        WHEN difference = 0 THEN 'matched' WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS status,
    coalesce(owed, 0) AS expected_minor, coalesce(n, 0) AS lines, coalesce(collected, 0)::BIGINT AS collected_minor,
    coalesce(fees, 0)::BIGINT AS fees_minor, difference::BIGINT AS difference_minor
FROM sides
