SELECT store_id, order_id, business_date, line.product_id, line.quantity, line.amount_minor
FROM (SELECT store_id, order_id, business_date, unnest(line_items) AS line FROM live_orders)
WHERE line.product_id IS NOT NULL
