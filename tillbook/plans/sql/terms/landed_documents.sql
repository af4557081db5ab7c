-- The bodies of handled deliveries and the elements of good pages, with the envelope of a change log row.
SELECT entity AS kind, delivery_id AS landed_id, NULL AS pos, store_id, topic, event_id, received_at, doc,
    verdict = 'valid' AS trusted
FROM checked_deliveries WHERE entity <> 'unhandled'
UNION ALL
SELECT resource, page_id, pos, store_id, 'pull', concat('pull-', page_id, '-', pos), fetched_at, doc, true
FROM page_elements
