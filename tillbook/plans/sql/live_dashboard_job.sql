WITH facts AS (
    SELECT store_id, created_at AS instant, 1 AS orders, total_minor AS sales_minor
    FROM merged_orders WHERE loaded = 'both' AND cancelled_at IS NULL
    UNION ALL BY NAME
    SELECT store_id, event_ts AS instant, amount_minor AS captured_minor, fee_minor AS fees_minor
    FROM merged_payments WHERE loaded = 'both' AND status = 'captured'
    UNION ALL BY NAME SELECT store_id, event_ts AS instant, amount_minor AS refunds_minor FROM merged_refunds
    UNION ALL BY NAME SELECT store_id, shipped_at AS instant, freight_minor FROM merged_shipments
    UNION ALL BY NAME SELECT store_id, spend_date, spend_minor AS ad_spend_minor FROM merged_ad_spend
    UNION ALL BY NAME
    SELECT store_id, remitted_at AS instant, coalesce(collected_minor, 0) - coalesce(fee_minor, 0) AS cod_minor
    FROM (SELECT DISTINCT * FROM cod_remittances)
), days AS (
    SELECT store_id, coalesce(spend_date, timezone(coalesce(tz, 'UTC'), instant)::DATE) AS business_date,
        coalesce(sum(COLUMNS('^orders$|_minor$')), 0)::BIGINT
    FROM facts LEFT JOIN stores USING (store_id) GROUP BY ALL
)
SELECT * EXCLUDE (cod_minor),
    captured_minor - fees_minor - refunds_minor - freight_minor - ad_spend_minor AS net_cash_minor, cod_minor,
    net_cash_minor + cod_minor AS total_cash_minor
FROM days
