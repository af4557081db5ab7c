SELECT page_id, store_id, resource, fetched_at, NULL AS pos, reason FROM checked_pages WHERE reason IS NOT NULL
UNION ALL
SELECT landed_id, store_id, kind, received_at, pos, reason FROM landed_records WHERE pos IS NOT NULL
    AND reason IS NOT NULL
