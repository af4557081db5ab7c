WITH entries AS (
    SELECT store_id, doc ->> 'partner' AS shipping_partner, own_id AS awb, received_at AS fetched_at,
        unnest(json_extract(doc, '$.scans[*]')) AS entry
    FROM landed_records WHERE reason IS NULL AND kind = 'tracking'
), sighted AS (
    SELECT *, false AS landed FROM tracking_scans
    UNION ALL BY NAME
    SELECT *, true AS landed, entry ->> 'code' AS code,
        TRY_CAST(regexp_extract(entry ->> 'time', '^\d{4}-\d\d-\d\dT.+(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ) AS event_ts
    FROM entries
)
SELECT store_id, s.shipping_partner, awb, event_ts, coalesce(c.status, 'unknown') AS status, fetched_at, landed,
    upper(trim(s.code, ' ')) AS code
FROM sighted s LEFT JOIN courier_codes c ON c.shipping_partner = s.shipping_partner
    AND c.code = upper(trim(s.code, ' '))
WHERE event_ts IS NOT NULL
