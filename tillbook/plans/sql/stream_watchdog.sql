SELECT store_id, feed, finished_at AS last_ok_at, finished_at + to_minutes(2 * cadence_minutes) AS alert_at
FROM (SELECT DISTINCT store_id, feed, finished_at FROM feed_health_log WHERE status = 'ok')
JOIN store_feeds USING (store_id, feed)
QUALIFY coalesce(lead(finished_at) OVER (PARTITION BY store_id, feed ORDER BY finished_at) > alert_at, true)
    AND alert_at < (SELECT max(finished_at) FROM feed_health_log)
