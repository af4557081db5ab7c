SELECT landed_id AS page_id, pos, store_id, kind AS resource, raw_amount, amount_minor
FROM landed_records WHERE kind IN ('orders', 'ads', 'products', 'velocity', 'itl', 'payments')
