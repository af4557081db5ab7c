WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, feed ORDER BY finished_at, run_id) AS place
    FROM (SELECT DISTINCT * FROM feed_health_log WHERE finished_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00')
), feeds AS (
    SELECT store_id, feed, cadence_minutes, max(finished_at) AS last_run_at,
        max(finished_at) FILTER (status = 'ok') AS last_ok_at,
        count(run_id) - coalesce(max(place) FILTER (status = 'ok'), 0) AS failures_since_ok
    FROM store_feeds LEFT JOIN runs USING (store_id, feed) GROUP BY ALL
)
SELECT store_id, feed,
    CASE WHEN last_run_at IS NULL THEN 'never_run'
        WHEN last_ok_at IS NULL OR last_ok_at + to_minutes(2 * cadence_minutes) < TIMESTAMPTZ '2024-05-01 00:00:00+00'
            THEN 'stale'
        WHEN failures_since_ok > 0 THEN 'failing' ELSE 'healthy' END AS health,
    last_run_at, last_ok_at, failures_since_ok
FROM feeds
