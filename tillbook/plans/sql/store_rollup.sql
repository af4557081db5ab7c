SELECT CASE grouping(store_id, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'store' ELSE 'currency' END AS level,
    currency, store_id, month_start, sum(placed)::BIGINT AS orders, sum(sales)::BIGINT AS sales_minor,
    sum(captured)::BIGINT AS captured_minor, sum(fees + refunded + freight + ads)::BIGINT AS costs_minor,
    captured_minor - costs_minor AS net_cash_minor, sum(sales) / nullif(sum(ads), 0) AS roas
FROM (SELECT *, date_trunc('month', business_date)::DATE AS month_start FROM money_facts WHERE currency IS NOT NULL)
GROUP BY currency, ROLLUP (store_id, month_start)
