SELECT store_id, order_id, (row_number() OVER (ORDER BY created_at DESC, order_id DESC))::INT AS row_no, order_ref,
    customer_id, created_at, total_minor, cancelled_at
FROM latest_orders
WHERE store_id = (SELECT store_id FROM stores ORDER BY store_id <> 'store-03', store_id <> 'store-05', ordinal LIMIT 1)
QUALIFY row_no BETWEEN 11 AND 35
