SELECT * EXCLUDE (landed_id, pos) FROM landed_shipments
QUALIFY row_number() OVER (
    PARTITION BY store_id, shipping_partner, awb ORDER BY fetched_at DESC, landed_id DESC, pos DESC) = 1
