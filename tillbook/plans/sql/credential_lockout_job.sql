WITH attempts AS (
    SELECT *, if(feed IN ('products', 'customers'), 'orders', feed) AS integration
    FROM (
        SELECT store_id, resource AS feed, fetched_at AS tried_at, reason IS NULL AS ok, body AS answer,
            coalesce(http_status IN (401, 403), false) AS by_status
        FROM checked_pages
        UNION ALL
        SELECT store_id, feed, finished_at, status = 'ok', message, false FROM (SELECT DISTINCT * FROM feed_health_log)
    ) WHERE integration IN ('orders', 'ads', 'payments', 'velocity', 'itl')
), refused AS (
    SELECT *, (
        SELECT min(s.tried_at) FROM attempts s
        WHERE s.ok AND s.store_id = r.store_id AND s.integration = r.integration AND s.tried_at > r.tried_at
    ) AS recovered_at
    FROM attempts r
    WHERE NOT ok AND (by_status OR answer ILIKE '%token rejected%' OR answer ILIKE '%Access Token Not Match%')
)
SELECT store_id, integration, min(tried_at) AS started_at, max(tried_at) AS last_refused_at, recovered_at,
    count(*) AS refusals, count(*) FILTER (NOT by_status) AS text_only
FROM refused GROUP BY ALL
