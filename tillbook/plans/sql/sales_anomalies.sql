WITH usual AS (
    SELECT d.store_id, d.business_date, d.orders, median(e.orders::DOUBLE) AS usual_orders,
        mad(e.orders::DOUBLE) AS spread
    FROM sales_days d JOIN sales_days e
        ON e.store_id = d.store_id AND e.business_date BETWEEN d.business_date - 28 AND d.business_date - 1
    GROUP BY ALL HAVING count(*) = 28
)
SELECT *, (usual.orders - usual_orders) / greatest(spread, 1) AS score,
    CASE WHEN score > 5 THEN 'spike' WHEN score < -5 THEN 'drop' ELSE 'normal' END AS flag
FROM usual
