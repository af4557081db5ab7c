WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, product_id) AS holders,
        count(DISTINCT order_id) OVER (PARTITION BY store_id) AS baskets
    FROM (SELECT DISTINCT store_id, order_id, product_id FROM live_lines)
)
SELECT store_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both, a.holders AS orders_a,
    b.holders AS orders_b, count(*) * a.baskets / (a.holders * b.holders) AS lift
FROM held a JOIN held b USING (store_id, order_id) WHERE a.product_id < b.product_id
GROUP BY store_id, a.product_id, b.product_id, a.holders, b.holders, a.baskets HAVING count(*) >= 2
