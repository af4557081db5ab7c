-- Each document's own id, time and money text, wherever its kind keeps them, and why it is unusable if it is.
WITH picked AS (
    SELECT *,
        CASE WHEN kind IN ('payment', 'refund') THEN json_extract(doc, '$.payload.' || kind)
            WHEN kind = 'payout' THEN json_extract(doc, '$.payload.settlement') ELSE doc END AS item,
        CASE WHEN kind IN ('payment', 'payments', 'refund', 'payout') THEN item ->> 'id'
            WHEN kind IN ('velocity', 'tracking') THEN nullif(upper(trim(doc ->> 'awb', ' ')), '')
            WHEN kind = 'itl' THEN nullif(upper(trim(doc ->> 'awb_no', ' ')), '')
            WHEN kind = 'ads' THEN doc ->> 'campaign_id'
            ELSE TRY_CAST(doc ->> 'id' AS BIGINT)::VARCHAR END AS own_id,
        list_transform(
            [doc ->> (CASE kind WHEN 'velocity' THEN 'shipped_at' ELSE 'updated_at' END), doc ->> 'created_at',
                doc ->> 'cancelled_at'],
            lambda t: TRY_CAST(regexp_extract(t, '^\d{4}-\d\d-\d\dT.+(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)) AS instants,
        doc ->> (CASE kind WHEN 'payments' THEN 'updated_at' WHEN 'itl' THEN 'booked_on' ELSE 'created_at' END)
            AS seconds,
        doc ->> (CASE kind WHEN 'ads' THEN 'spend' WHEN 'products' THEN 'price' WHEN 'velocity' THEN 'freight'
            WHEN 'itl' THEN 'charge' WHEN 'payments' THEN 'amount' ELSE 'total' END) AS raw_amount
    FROM landed_documents
), typed AS (
    SELECT *, instants[2] AS created_at, instants[3] AS cancelled_at,
        CASE WHEN kind IN ('payment', 'payments', 'refund', 'payout', 'itl')
            THEN to_timestamp(TRY_CAST(seconds AS BIGINT))
            ELSE instants[1] END AS event_ts,
        TRY_CAST(regexp_extract(doc ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS spend_date,
        CASE WHEN kind IN ('payment', 'payments', 'refund', 'payout') THEN TRY_CAST(item ->> 'amount' AS BIGINT)
            ELSE TRY_CAST(TRY_CAST(regexp_extract(raw_amount, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(30, 2)) * 100
                AS BIGINT) END AS amount_minor
    FROM picked
)
SELECT *,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN if(pos IS NULL, 'malformed_body', 'not_an_object')
        WHEN event_id IS NULL OR own_id IS NULL OR (kind = 'ads' AND (doc ->> 'account_id') IS NULL)
            OR (kind = 'tracking' AND (doc ->> 'partner') IS NULL) THEN 'missing_key'
        WHEN kind = 'ads'
            THEN CASE WHEN spend_date IS NULL THEN 'bad_time' WHEN amount_minor IS NULL THEN 'bad_amount' END
        WHEN (kind <> 'tracking' AND event_ts IS NULL) OR (kind IN ('order', 'orders') AND created_at IS NULL)
            THEN 'bad_time' END AS reason
FROM typed
