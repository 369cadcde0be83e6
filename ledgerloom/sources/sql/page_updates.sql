SELECT *
FROM page_elements
WHERE update_id IS NOT NULL AND migration_id IS NOT NULL AND record_time IS NOT NULL
