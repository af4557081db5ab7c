SELECT * FROM ad_snapshots
QUALIFY row_number() OVER (PARTITION BY store_id, ad_account_id, campaign_id, spend_date ORDER BY fetched_at DESC) = 1
