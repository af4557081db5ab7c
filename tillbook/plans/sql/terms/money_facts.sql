SELECT store_id, currency, coalesce(spend_date, timezone(coalesce(tz, 'UTC'), instant)::DATE) AS business_date,
    coalesce(COLUMNS(['placed', 'sales', 'captured', 'fees', 'refunded', 'freight', 'ads']), 0)
FROM (
    SELECT store_id, created_at AS instant, 1 AS placed, total_minor AS sales FROM live_orders
    UNION ALL BY NAME SELECT store_id, event_ts AS instant, amount_minor AS captured, fee_minor AS fees
    FROM all_captures
    UNION ALL BY NAME SELECT store_id, event_ts AS instant, amount_minor AS refunded FROM all_refunds
    UNION ALL BY NAME SELECT store_id, shipped_at AS instant, freight_minor AS freight FROM shipments
    UNION ALL BY NAME SELECT store_id, spend_date, spend_minor AS ads FROM latest_ad_spend
) LEFT JOIN stores USING (store_id)
