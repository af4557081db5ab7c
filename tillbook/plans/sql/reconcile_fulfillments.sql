SELECT f.store_id, fulfillment_id, f.order_id, f.awb, count(s.awb) AS candidates,
    CASE WHEN f.status = 'cancelled' THEN 'cancelled' WHEN f.awb IS NULL THEN 'no_awb'
        WHEN count(s.awb) = 0 THEN 'unknown_awb' WHEN bool_or(linked_order = f.order_id) THEN 'matched'
        WHEN f.order_id IS NULL OR count(linked_order) = 0 THEN 'unverified' ELSE 'other_order' END AS finding
FROM (SELECT * REPLACE (nullif(upper(trim(awb, ' ')), '') AS awb) FROM latest_fulfillments) f
LEFT JOIN linked_shipments s ON s.store_id = f.store_id AND s.awb = f.awb
GROUP BY f.store_id, fulfillment_id, f.order_id, f.awb, f.status
