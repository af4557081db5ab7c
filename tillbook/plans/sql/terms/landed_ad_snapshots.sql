SELECT landed_id, pos, own_id AS campaign_id, store_id, doc ->> 'account_id' AS ad_account_id,
    doc ->> 'campaign_name' AS campaign_name, spend_date, amount_minor AS spend_minor, received_at AS fetched_at
FROM landed_records WHERE reason IS NULL AND kind = 'ads'
