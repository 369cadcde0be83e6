WITH delivered AS (
    SELECT update_id, migration_id, count(*) AS copies, min(inserted_timestamp) AS first_load
    FROM raw_updates
    GROUP BY ALL
), recorded AS (
    SELECT date_trunc('hour', record_time) AS record_hour, event_count, copies,
        floor(date_diff('microsecond', record_time, first_load) / 1e6)::BIGINT AS delay
    FROM silver_updates JOIN delivered USING (update_id, migration_id)
), calendar AS (
    SELECT unnest(generate_series(min(record_hour), max(record_hour), INTERVAL 1 HOUR))
        AS record_hour
    FROM recorded
)
SELECT record_hour,
    count(delay) AS updates,
    coalesce(sum(event_count), 0)::BIGINT AS events,
    coalesce(sum(copies), 0)::BIGINT AS deliveries,
    count(*) FILTER (delay > 3600) AS late_updates,
    max(delay) AS max_delay_seconds
FROM calendar LEFT JOIN recorded USING (record_hour)
GROUP BY record_hour
