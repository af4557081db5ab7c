SELECT store_id, shipping_partner, awb, order_id, order_ref, shipped_at, freight_minor, fetched_at AS first_seen_at
FROM landed_shipments ANTI JOIN shipments USING (store_id, shipping_partner, awb)
QUALIFY row_number() OVER (PARTITION BY store_id, shipping_partner, awb ORDER BY fetched_at, landed_id, pos) = 1
