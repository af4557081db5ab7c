SELECT page_id, (unnest(range(json_array_length(elements)::BIGINT)))::INT AS pos, store_id, resource, fetched_at,
    unnest(json_extract(elements, '$[*]')) AS doc
FROM checked_pages WHERE reason IS NULL
