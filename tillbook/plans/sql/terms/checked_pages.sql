SELECT *,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN resource NOT IN ('orders', 'payments', 'ads', 'products', 'customers', 'velocity', 'itl', 'tracking')
            THEN 'unknown_resource'
        WHEN json_type(whole) IS DISTINCT FROM 'OBJECT' THEN 'malformed_body'
        WHEN json_type(elements) IS DISTINCT FROM 'ARRAY' THEN 'missing_array' END AS reason
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS whole,
        json_extract(whole, CASE resource WHEN 'velocity' THEN 'shipments' WHEN 'itl' THEN 'result' ELSE 'data' END)
            AS elements
    FROM api_pages
)
