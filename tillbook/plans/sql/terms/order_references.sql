SELECT store_id, order_ref, count(*) AS users, CASE WHEN count(*) = 1 THEN min(order_id) END AS only_order
FROM latest_orders GROUP BY ALL
