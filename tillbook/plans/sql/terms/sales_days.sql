SELECT store_id, business_date, count(order_id) AS orders, coalesce(sum(total_minor), 0)::BIGINT AS sales_minor
FROM (
    SELECT store_id, unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
        AS business_date
    FROM live_orders GROUP BY store_id
) LEFT JOIN live_orders USING (store_id, business_date)
GROUP BY ALL
