SELECT store_id, shipping_partner, awb, order_id, order_ref, shipped_at, freight_minor, dest_zone, weight_grams,
    fetched_at, bool_and(landed_id IS NOT NULL) OVER waybill AS is_new
FROM (SELECT * FROM shipments UNION ALL BY NAME SELECT * FROM landed_shipments)
WINDOW waybill AS (PARTITION BY store_id, shipping_partner, awb)
QUALIFY row_number() OVER (waybill ORDER BY fetched_at DESC, landed_id DESC NULLS LAST, pos DESC) = 1
