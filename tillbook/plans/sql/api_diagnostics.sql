SELECT store_id, resource, count(*) AS pages, count(*) FILTER (verdict = 'unauthorized') AS unauthorized,
    count(*) FILTER (verdict = 'throttled') AS throttled, count(*) FILTER (verdict = 'bad_request') AS bad_request,
    count(*) FILTER (verdict = 'unavailable') AS unavailable, count(*) FILTER (verdict = 'unreadable') AS unreadable,
    max(fetched_at) FILTER (verdict = 'ok') AS last_good_at, last(verdict ORDER BY fetched_at, page_id) AS diagnosis
FROM (
    SELECT *, CASE WHEN reason IS NULL THEN 'ok'
        WHEN http_status IN (401, 403) OR regexp_matches(body, '(?i)token rejected|Access Token Not Match')
            THEN 'unauthorized'
        WHEN http_status = 429 OR regexp_matches(whole ->> 'error', '(?i)rate.?limit|too many requests|throttl')
            THEN 'throttled'
        WHEN http_status BETWEEN 400 AND 499 AND http_status <> 408 THEN 'bad_request'
        WHEN reason = 'http_error' OR regexp_matches(whole ->> 'error', '(?i)unavailable|timed? ?out|maintenance')
            THEN 'unavailable'
        ELSE 'unreadable' END AS verdict
    FROM checked_pages
) GROUP BY store_id, resource
