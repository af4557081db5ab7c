SELECT store_id, grain, date_trunc(grain, business_date)::DATE AS period_start, currency, sum(placed)::BIGINT AS orders,
    sum(sales)::BIGINT AS sales_minor, sum(captured)::BIGINT AS captured_minor, sum(fees)::BIGINT AS fees_minor,
    sum(refunded)::BIGINT AS refunds_minor, sum(freight)::BIGINT AS freight_minor, sum(ads)::BIGINT AS ad_spend_minor,
    sum(captured - fees - refunded - freight - ads)::BIGINT AS net_cash_minor,
    sum(sales) / nullif(sum(placed), 0) AS avg_order_value, sum(sales) / nullif(sum(ads), 0) AS roas
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM money_facts) GROUP BY ALL
