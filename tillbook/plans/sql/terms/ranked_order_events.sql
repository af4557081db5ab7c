SELECT *, CASE topic WHEN 'orders/create' THEN 0 WHEN 'orders/cancelled' THEN 2 ELSE 1 END AS topic_rank
FROM order_events
