WITH delivery AS (
    SELECT update_id, migration_id, record_time, inserted_timestamp, invocation_id,
        (epoch_us(record_time) // 1000000 + 50000) // 100000 * 100000 AS bucket
    FROM raw_updates
), batch AS (
    SELECT * FROM delivery WHERE inserted_timestamp >= TIMESTAMP '2025-11-10'
)
SELECT *
FROM delivery
WHERE inserted_timestamp < TIMESTAMP '2025-11-10' AND NOT (
    update_id IN (SELECT update_id FROM batch) AND bucket >= (SELECT min(bucket) FROM batch)
)
UNION ALL
SELECT * FROM batch
