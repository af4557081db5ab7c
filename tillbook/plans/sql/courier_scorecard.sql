SELECT *, coalesce(cost_per_delivery = min(cost_per_delivery) OVER (PARTITION BY store_id, dest_zone), false)
    AS cheapest
FROM (
    SELECT store_id, dest_zone, shipping_partner, count(*) AS closed,
        count(*) FILTER (status = 'delivered') AS delivered,
        count(*) FILTER (status = 'delivered' AND failed_attempts = 0) / count(*) AS first_attempt_rate,
        avg(transit_hours) AS mean_transit_hours,
        sum(freight_minor) / nullif(count(freight_minor) FILTER (status = 'delivered'), 0) AS cost_per_delivery
    FROM tracked_shipments WHERE status IN ('delivered', 'returned') AND dest_zone IS NOT NULL GROUP BY ALL
)
