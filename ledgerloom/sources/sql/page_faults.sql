SELECT file_name, page_position,
    CASE
        WHEN update_id IS NULL THEN 'unusable_update_id'
        WHEN migration_id IS NULL THEN 'unusable_migration_id'
        WHEN record_time IS NULL THEN 'unusable_record_time'
    END AS fault,
    inserted_timestamp AS landed_at,
    invocation_id
FROM page_elements
WHERE fault IS NOT NULL
UNION ALL
SELECT file_name, NULL,
    CASE
        WHEN coalesce(trim(response), '') = '' THEN 'empty_response'
        WHEN NOT json_valid(response) THEN 'unparsable_response'
        ELSE 'no_transactions'
    END,
    landed_at,
    invocation_id
FROM parsed_pages
WHERE transactions IS NULL
