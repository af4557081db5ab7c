WITH known AS (
    SELECT *, timezone(coalesce(tz, 'UTC'), created_at)::DATE AS business_date
    FROM ranked_order_events LEFT JOIN stores USING (store_id) WHERE received_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY store_id, order_id ORDER BY event_ts DESC, topic_rank DESC, event_id DESC, received_at DESC) = 1
)
SELECT store_id, business_date, count(*) FILTER (published) AS published_orders,
    coalesce(sum(total_minor) FILTER (published), 0)::BIGINT AS published_sales_minor,
    count(*) FILTER (NOT published) AS final_orders,
    coalesce(sum(total_minor) FILTER (NOT published), 0)::BIGINT AS final_sales_minor,
    published_orders <> final_orders OR published_sales_minor <> final_sales_minor AS restated
FROM (
    SELECT store_id, business_date, total_minor, true AS published FROM known WHERE cancelled_at IS NULL
    UNION ALL SELECT store_id, business_date, total_minor, false FROM live_orders
) WHERE business_date < '2024-03-01' GROUP BY 1, 2
