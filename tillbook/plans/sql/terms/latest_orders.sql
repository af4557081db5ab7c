SELECT e.*, timezone(coalesce(tz, 'UTC'), created_at)::DATE AS business_date
FROM ranked_order_events e LEFT JOIN stores USING (store_id)
QUALIFY row_number() OVER (
    PARTITION BY store_id, order_id ORDER BY event_ts DESC, topic_rank DESC, event_id DESC, received_at DESC) = 1
