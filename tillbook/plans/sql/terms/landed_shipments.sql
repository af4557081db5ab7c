SELECT landed_id, pos, own_id AS awb, store_id, kind AS shipping_partner,
    TRY_CAST(doc ->> if(kind = 'itl', 'shop_order_id', 'order_id') AS BIGINT) AS order_id,
    doc ->> if(kind = 'itl', 'order_no', 'order_ref') AS order_ref, event_ts AS shipped_at,
        amount_minor AS freight_minor,
    doc ->> if(kind = 'itl', 'lane', 'zone') AS dest_zone,
    TRY_CAST(doc ->> if(kind = 'itl', 'grams', 'weight_grams') AS BIGINT) AS weight_grams, received_at AS fetched_at
FROM landed_records WHERE reason IS NULL AND kind IN ('velocity', 'itl')
