SELECT store_id, linked_order AS order_id, min(t.shipped_at) AS shipped_at, min(delivered_at) AS delivered_at,
    bool_and(status IN ('delivered', 'returned')) AS all_closed, bool_or(status = 'returned') AS any_returned,
    sum(t.freight_minor) FILTER (status = 'returned') AS wasted_freight
FROM linked_shipments JOIN tracked_shipments t USING (store_id, shipping_partner, awb)
GROUP BY store_id, linked_order
