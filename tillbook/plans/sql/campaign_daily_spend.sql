SELECT store_id, ad_account_id, campaign_id, spend_date, l.campaign_name, l.spend_minor,
    l.fetched_at AS last_fetched_at,
    count(DISTINCT s.fetched_at) AS pulls, max(s.spend_minor) - l.spend_minor AS corrected_minor
FROM latest_ad_spend l JOIN ad_snapshots s USING (store_id, ad_account_id, campaign_id, spend_date)
GROUP BY 1, 2, 3, 4, 5, 6, 7
