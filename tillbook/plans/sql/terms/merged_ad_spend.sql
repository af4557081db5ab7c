SELECT store_id, ad_account_id, campaign_id, spend_date, campaign_name, spend_minor, fetched_at,
    bool_and(landed_id IS NOT NULL) OVER campaign_day AS is_new
FROM (SELECT * FROM ad_snapshots UNION ALL BY NAME SELECT * FROM landed_ad_snapshots)
WINDOW campaign_day AS (PARTITION BY store_id, ad_account_id, campaign_id, spend_date)
QUALIFY row_number() OVER (campaign_day ORDER BY fetched_at DESC, landed_id DESC NULLS LAST, pos DESC) = 1
