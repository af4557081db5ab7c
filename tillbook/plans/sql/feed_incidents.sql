WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER (
        PARTITION BY store_id, feed ORDER BY finished_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS spell
    FROM (SELECT DISTINCT * FROM feed_health_log)
)
SELECT store_id, feed, first(run_id ORDER BY finished_at, run_id) AS first_run_id, min(finished_at) AS started_at,
    first(message ORDER BY finished_at, run_id) AS first_message, count(*) FILTER (status <> 'ok') AS failed_runs,
    max(finished_at) FILTER (status = 'ok') AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 6e7 AS minutes_to_recover
FROM numbered GROUP BY store_id, feed, spell HAVING failed_runs > 0
