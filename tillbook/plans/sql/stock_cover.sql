SELECT store_id, product_id, on_hand, coalesce(units, 0)::BIGINT AS units_28d,
    CASE WHEN on_hand IS NOT NULL AND units_28d > 0 THEN 28 * greatest(on_hand, 0) / units_28d END AS days_of_cover,
    CASE WHEN on_hand IS NULL THEN 'unknown' WHEN on_hand <= 0 THEN 'out' WHEN units_28d <= 0 THEN 'idle'
        WHEN days_of_cover < 14 THEN 'low' ELSE 'ok' END AS stock_state
FROM product_records LEFT JOIN (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM live_lines WHERE business_date BETWEEN '2024-04-03' AND '2024-04-30' GROUP BY ALL
) USING (store_id, product_id)
