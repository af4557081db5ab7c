WITH typed AS (
    SELECT store_id, 'domain' AS kind, account_ref AS raw_value, '[a-z0-9-]+(\.[a-z0-9-]+)+' AS pattern,
        regexp_replace(regexp_replace(lower(trim(account_ref, ' ')), '^https?://', ''), '/$', '') AS cleaned
    FROM store_feeds WHERE feed = 'orders'
    UNION
    SELECT store_id, 'ad_account', account_ref, 'act_[0-9]+',
        regexp_replace(lower(trim(account_ref, ' ')), '^([0-9]+)$', 'act_\1')
    FROM store_feeds WHERE feed = 'ads'
    UNION
    SELECT store_id, 'awb', awb, '[A-Z0-9]+', upper(trim(awb, ' ')) FROM fulfillment_events
)
SELECT store_id, kind, raw_value, CASE WHEN regexp_full_match(cleaned, pattern) THEN cleaned END AS clean_value,
    clean_value IS NOT NULL AS valid
FROM typed WHERE raw_value IS NOT NULL
