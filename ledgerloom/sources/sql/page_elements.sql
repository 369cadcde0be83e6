-- Each element of each page, with as much of its header as can be read.
SELECT file_name,
    (place - 1)::INT AS page_position,
    element ->> 'update_id' AS update_id,
    TRY_CAST(element ->> 'migration_id' AS BIGINT) AS migration_id,
    TRY_CAST(element ->> 'record_time' AS TIMESTAMP) AS record_time,
    element::VARCHAR AS update_json,
    landed_at AS inserted_timestamp,
    invocation_id
FROM parsed_pages, unnest(transactions) WITH ORDINALITY AS listed(element, place)
