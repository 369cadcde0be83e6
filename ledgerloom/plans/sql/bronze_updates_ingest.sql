SELECT *
FROM page_updates
WHERE (migration_id, record_time) > (
    SELECT (
        coalesce(max(migration_id), 0),
        coalesce(max(record_time) - INTERVAL 1 MINUTE, TIMESTAMP '2024-01-01')
    )
    FROM raw_updates
)
