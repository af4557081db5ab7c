SELECT store_id, campaign_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY spend_minor DESC, campaign_id))::INT AS spend_rank,
    spend_minor, active_days, spend_minor / nullif(sum(spend_minor) OVER (PARTITION BY store_id), 0) AS spend_share
FROM (
    SELECT store_id, campaign_id, sum(spend_minor)::BIGINT AS spend_minor,
        count(DISTINCT spend_date) FILTER (spend_minor > 0) AS active_days
    FROM latest_ad_spend GROUP BY ALL
)
QUALIFY spend_rank <= 5
