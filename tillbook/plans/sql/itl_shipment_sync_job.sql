SELECT * FROM merged_shipments WHERE shipping_partner = 'itl'
