SELECT store_id, product_id, sum(quantity)::BIGINT AS units,
    (sum(sum(quantity)) OVER (PARTITION BY store_id))::BIGINT AS store_units
FROM live_lines WHERE quantity > 0 GROUP BY store_id, product_id
QUALIFY units * 50 >= store_units
