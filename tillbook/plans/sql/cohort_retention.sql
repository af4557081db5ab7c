WITH bought AS (
    SELECT store_id, customer_id, total_minor, business_date,
        date_trunc('month', min(business_date) OVER (PARTITION BY store_id, customer_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, business_date) AS months_since,
        max(business_date) OVER (PARTITION BY store_id) AS last_date
    FROM live_orders WHERE customer_id IS NOT NULL
), cells AS (
    SELECT store_id, cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, max(last_date)))) AS months_since
    FROM bought GROUP BY store_id, cohort_month
)
SELECT *, sum(sales_minor) OVER (PARTITION BY store_id, cohort_month ORDER BY months_since) / cohort_size
    AS sales_per_customer
FROM (
    SELECT store_id, cohort_month, months_since::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
        coalesce(sum(total_minor), 0)::BIGINT AS sales_minor
    FROM cells LEFT JOIN bought USING (store_id, cohort_month, months_since) GROUP BY 1, 2, 3, 4
)
