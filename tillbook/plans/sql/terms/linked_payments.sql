SELECT p.*, o.order_id AS linked_order
FROM all_payments p LEFT JOIN order_references r USING (store_id, order_ref)
LEFT JOIN latest_orders o ON o.store_id = p.store_id AND o.order_id = coalesce(p.order_id, r.only_order)
