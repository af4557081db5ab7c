SELECT store_id, date_trunc('month', business_date)::DATE AS month_start, has_capture IS NOT NULL AS prepaid,
    count(*) AS closed_orders, count(*) FILTER (any_returned) AS returned_orders,
    returned_orders / closed_orders AS return_rate,
    coalesce(sum(total_minor) FILTER (any_returned), 0)::BIGINT AS returned_sales_minor,
    coalesce(sum(wasted_freight), 0)::BIGINT AS wasted_freight_minor
FROM latest_orders JOIN order_parcels USING (store_id, order_id) LEFT JOIN paid_orders USING (store_id, order_id)
WHERE all_closed GROUP BY 1, 2, 3
