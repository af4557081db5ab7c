WITH configured AS (
    SELECT store_id AS owner, regexp_replace(lower(trim(account_ref, ' ')), '^([0-9]+)$', 'act_\1') AS account
    FROM store_feeds WHERE feed = 'ads' AND regexp_full_match(account, 'act_[0-9]+')
), used AS (
    SELECT store_id, ad_account_id, sum(spend_minor)::BIGINT AS spend_minor, max(spend_date) AS last_spend_date
    FROM latest_ad_spend GROUP BY ALL
)
SELECT used.*,
    CASE bool_or(owner = store_id) WHEN true THEN 'own' WHEN false THEN 'other_store' ELSE 'not_configured' END
        AS finding
FROM used LEFT JOIN configured ON account = regexp_replace(lower(trim(ad_account_id, ' ')), '^([0-9]+)$', 'act_\1')
GROUP BY ALL
