SELECT landed_id, event_id, store_id, topic, event_ts, received_at, own_id::BIGINT AS order_id,
    doc ->> 'name' AS order_ref,
    TRY_CAST(doc ->> '$.customer.id' AS BIGINT) AS customer_id, created_at, amount_minor AS total_minor, cancelled_at,
    CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN list_transform(json_extract(doc, '$.items[*]'), lambda line: {
            'product_id': TRY_CAST(line ->> 'product_id' AS BIGINT),
            'quantity': TRY_CAST(line ->> 'quantity' AS BIGINT),
            'amount_minor': TRY_CAST(TRY_CAST(
                regexp_extract(line ->> 'amount', '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(30, 2)) * 100 AS BIGINT)
        }) END AS line_items,
    CASE topic WHEN 'orders/create' THEN 0 WHEN 'orders/cancelled' THEN 2 ELSE 1 END AS topic_rank
FROM landed_records WHERE reason IS NULL AND kind IN ('order', 'orders')
