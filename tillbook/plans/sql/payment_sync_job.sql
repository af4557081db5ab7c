WITH synced AS (SELECT * EXCLUDE (loaded) FROM merged_payments WHERE loaded = 'pulls')
SELECT synced.*,
    CASE WHEN stored.status IS NULL THEN 'inserted' WHEN stored IS NOT DISTINCT FROM synced THEN 'kept'
        ELSE 'updated' END AS outcome
FROM synced LEFT JOIN all_payments AS stored USING (store_id, payment_id)
