SELECT store_id, resource, fetched_at, if(count(reason) > 0, 'error', 'ok') AS status, count(*) AS pages,
    count(reason) AS bad_pages, coalesce(sum(usable), 0)::BIGINT AS rows_written,
    coalesce(sum(unusable), 0)::BIGINT AS rows_rejected
FROM checked_pages LEFT JOIN (
    SELECT landed_id AS page_id, count(*) - count(reason) AS usable, count(reason) AS unusable
    FROM landed_records WHERE pos IS NOT NULL GROUP BY ALL
) USING (page_id)
GROUP BY store_id, resource, fetched_at
