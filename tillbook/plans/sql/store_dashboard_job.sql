WITH shown AS (
    SELECT store_id, unnest(generate_series(DATE '2024-04-01', DATE '2024-04-30', INTERVAL 1 DAY))::DATE
        AS business_date
    FROM (SELECT store_id FROM stores ORDER BY store_id <> 'store-77', store_id <> 'store-03', ordinal LIMIT 1)
)
SELECT store_id, business_date, coalesce(sum(placed), 0)::BIGINT AS orders,
    coalesce(sum(sales), 0)::BIGINT AS sales_minor,
    coalesce(sum(captured), 0)::BIGINT AS captured_minor, coalesce(sum(fees), 0)::BIGINT AS fees_minor,
    coalesce(sum(refunded), 0)::BIGINT AS refunds_minor, coalesce(sum(freight), 0)::BIGINT AS freight_minor,
    coalesce(sum(ads), 0)::BIGINT AS ad_spend_minor,
    captured_minor - fees_minor - refunds_minor - freight_minor - ad_spend_minor AS net_cash_minor
FROM shown LEFT JOIN money_facts USING (store_id, business_date) GROUP BY 1, 2
