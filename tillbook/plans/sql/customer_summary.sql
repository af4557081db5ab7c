SELECT store_id, customer_id, name, count(*) AS orders, coalesce(sum(total_minor), 0)::BIGINT AS sales_minor,
    min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM live_orders LEFT JOIN customer_records USING (store_id, customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL
