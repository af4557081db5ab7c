SELECT DISTINCT * EXCLUDE (landed_id, pos) FROM landed_shipments WHERE shipping_partner = 'itl'
