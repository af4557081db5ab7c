SELECT store_id, date_trunc('week', business_date)::DATE AS week_start, count(*) AS orders,
    count(cancelled_at) AS cancelled, count(has_capture) FILTER (is_live) AS paid,
    count(to_ship) FILTER (is_live) AS shipped, count(to_deliver) FILTER (is_live) AS delivered,
    median(to_ship) FILTER (is_live AND to_ship >= 0) AS median_hours_to_ship,
    median(to_deliver) FILTER (is_live AND to_deliver >= 0) AS median_hours_to_deliver
FROM (
    SELECT *, cancelled_at IS NULL AS is_live, (epoch_us(shipped_at) - epoch_us(created_at)) / 3.6e9 AS to_ship,
        (epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9 AS to_deliver
    FROM latest_orders LEFT JOIN paid_orders USING (store_id, order_id)
    LEFT JOIN order_parcels USING (store_id, order_id)
) GROUP BY ALL
