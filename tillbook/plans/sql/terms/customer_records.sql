SELECT store_id, own_id::BIGINT AS customer_id, doc ->> 'name' AS name, doc ->> 'email' AS email,
    doc ->> 'phone' AS phone, event_ts AS updated_at
FROM landed_records WHERE reason IS NULL AND kind = 'customers'
QUALIFY row_number() OVER (
    PARTITION BY store_id, own_id ORDER BY event_ts DESC, received_at DESC, landed_id DESC, pos DESC) = 1
