SELECT store_id, own_id::BIGINT AS product_id, doc ->> 'title' AS title, amount_minor AS price_minor,
    TRY_CAST(doc ->> 'on_hand' AS BIGINT) AS on_hand, event_ts AS updated_at
FROM landed_records WHERE reason IS NULL AND kind = 'products'
QUALIFY row_number() OVER (
    PARTITION BY store_id, own_id ORDER BY event_ts DESC, received_at DESC, landed_id DESC, pos DESC) = 1
