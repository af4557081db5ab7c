SELECT store_id, timezone(coalesce(tz, 'UTC'), event_ts)::DATE AS business_date, count(*) AS attempts,
    count(*) FILTER (status = 'captured') AS captures, count(*) FILTER (status = 'failed') AS failures,
    coalesce(sum(amount_minor) FILTER (status = 'captured'), 0)::BIGINT AS captured_minor,
    coalesce(sum(amount_minor) FILTER (status = 'failed'), 0)::BIGINT AS failed_minor,
        captures / attempts AS success_rate
FROM all_payments LEFT JOIN stores USING (store_id) GROUP BY 1, 2
