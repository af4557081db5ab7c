SELECT store_id, product_id, title, on_hand, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount_minor), 0)::BIGINT AS sales_minor, count(DISTINCT order_id) AS orders
FROM live_lines LEFT JOIN product_records USING (store_id, product_id) GROUP BY ALL
