WITH newest AS (
    SELECT * FROM landed_order_events WHERE topic <> 'pull'
    QUALIFY row_number() OVER (
        PARTITION BY store_id, order_id
        ORDER BY event_ts DESC, topic_rank DESC, event_id DESC, received_at DESC, landed_id) = 1
)
SELECT store_id, order_id, generate_subscripts(line_items, 1)::INT AS line_no, unnest(line_items, recursive := true)
FROM newest
