SELECT delivery_id, store_id, feed,
    CASE feed
        WHEN 'orders'
            THEN TRY_CAST(regexp_extract(doc ->> 'updated_at', '^\d{4}-\d\d-\d\dT.+(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
        WHEN 'payments' THEN to_timestamp(TRY_CAST(doc ->> 'created_at' AS BIGINT)) END AS event_ts,
    timezone(coalesce(tz, 'UTC'), event_ts)::DATE AS business_date
FROM checked_deliveries LEFT JOIN stores USING (store_id)
