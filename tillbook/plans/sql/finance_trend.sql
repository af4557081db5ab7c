SELECT store_id, business_date, sales_minor, (sum(sales_minor) OVER by_day)::BIGINT AS running_sales_minor,
    (sum(sales_minor) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS trailing_7d_minor,
    sales_minor - lag(sales_minor) OVER by_day AS change_minor,
    change_minor / nullif(lag(sales_minor) OVER by_day, 0) AS change_rate
FROM sales_days WINDOW by_day AS (PARTITION BY store_id ORDER BY business_date)
