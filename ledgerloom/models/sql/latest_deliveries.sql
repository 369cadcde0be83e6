-- The delivery that counts for each update and migration.
SELECT *, TRY_CAST(update_json AS JSON) AS doc
FROM raw_updates
QUALIFY row_number() OVER (
    PARTITION BY update_id, migration_id
    ORDER BY inserted_timestamp DESC, record_time DESC, update_json DESC
) = 1
