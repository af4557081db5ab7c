SELECT DISTINCT store_id, linked_order AS order_id, true AS has_capture FROM linked_captures
