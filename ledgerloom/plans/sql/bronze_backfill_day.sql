SELECT *
FROM page_updates
WHERE record_time::DATE = DATE '2025-11-05' AND (migration_id, record_time) > (
    SELECT (coalesce(max(migration_id), 3), coalesce(max(record_time), TIMESTAMP '2025-11-05'))
    FROM raw_updates
    WHERE record_time::DATE = DATE '2025-11-05'
)
