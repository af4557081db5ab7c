SELECT store_id, date_trunc('week', business_date)::DATE AS week_start, count(*) FILTER (is_first) AS new_customers,
    coalesce(sum(total_minor) FILTER (is_first), 0)::BIGINT AS new_sales_minor,
    coalesce(sum(total_minor) FILTER (NOT is_first), 0)::BIGINT AS other_sales_minor,
    coalesce(sum(spend_minor), 0)::BIGINT AS ad_spend_minor,
    ad_spend_minor / nullif(new_customers, 0) AS cost_per_new_customer,
    new_sales_minor / nullif(ad_spend_minor, 0) AS new_customer_roas
FROM (
    SELECT store_id, business_date, total_minor, customer_id IS NOT NULL
        AND row_number() OVER (PARTITION BY store_id, customer_id ORDER BY created_at, order_id) = 1 AS is_first
    FROM live_orders
    UNION ALL BY NAME SELECT store_id, spend_date AS business_date, spend_minor FROM latest_ad_spend
) GROUP BY 1, 2
