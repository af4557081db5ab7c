SELECT store_id, order_id, business_date, currency, order_ref, customer_id, created_at, total_minor, cancelled_at
FROM latest_orders LEFT JOIN stores USING (store_id) WHERE business_date BETWEEN '2024-03-01' AND '2024-03-31'
