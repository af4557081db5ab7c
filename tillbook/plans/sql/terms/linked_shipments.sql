SELECT s.*, o.order_id AS linked_order, o.total_minor AS order_total_minor
FROM shipments s LEFT JOIN order_references r USING (store_id, order_ref)
LEFT JOIN latest_orders o ON o.store_id = s.store_id AND o.order_id = coalesce(s.order_id, r.only_order)
