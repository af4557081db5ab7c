SELECT store_id, shipping_partner, timezone(coalesce(tz, 'UTC'), shipped_at)::DATE AS ship_date, count(*) AS shipments,
    count(*) FILTER (status = 'delivered') AS delivered, count(*) FILTER (status = 'returned') AS returned,
    delivered / nullif(delivered + returned, 0) AS delivery_rate,
        returned / nullif(delivered + returned, 0) AS return_rate,
    quantile_cont(transit_hours, 0.5) AS median_transit_hours, quantile_cont(transit_hours, 0.9) AS p90_transit_hours,
    coalesce(sum(freight_minor), 0)::BIGINT AS freight_minor
FROM tracked_shipments LEFT JOIN stores USING (store_id) GROUP BY 1, 2, 3
