WITH spent AS (
    SELECT store_id, spend_date AS business_date, sum(spend_minor) AS x FROM latest_ad_spend GROUP BY ALL
), centred AS (
    SELECT store_id, x - avg(x) OVER same_weekday AS dx,
        coalesce(sales_minor, 0) - avg(coalesce(sales_minor, 0)) OVER same_weekday AS dy
    FROM spent LEFT JOIN sales_days USING (store_id, business_date)
    WINDOW same_weekday AS (PARTITION BY store_id, dayofweek(business_date))
)
SELECT store_id, count(*) AS days, sum(dx * dy) / nullif(sum(dx * dx), 0) AS sales_per_spend,
    pow(sum(dx * dy), 2) / nullif(sum(dx * dx) * sum(dy * dy), 0) AS partial_r2
FROM centred GROUP BY ALL
