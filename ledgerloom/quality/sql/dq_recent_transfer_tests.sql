WITH recent AS (
    SELECT *
    FROM fact_transfers
    WHERE event_id IN (
        SELECT event_id
        FROM transfer_events
        WHERE date_trunc('day', modified_timestamp)
            > TIMESTAMP '2025-11-01 06:00:00' - INTERVAL 36 HOUR
    )
), counted AS (
    SELECT count(*) AS checked_rows,
        count(*) - count(COLUMNS([
            'update_id', 'effective_at', 'event_id', 'event_index', 'choice', 'output_index',
            'sender', 'provider', 'receiver', 'amount', 'fact_transfer_id'
        ])) AS "not_null_\0",
        (SELECT count(*) FROM (SELECT 1 FROM recent GROUP BY fact_transfer_id HAVING count(*) > 1))
            AS "unique",
        (
            SELECT count(*)
            FROM (SELECT 1 FROM recent GROUP BY event_id, output_index HAVING count(*) > 1)
        ) AS unique_combination,
        count(DISTINCT nullif(choice, 'AmuletRules_Transfer')) AS accepted_values,
        (count(*) FILTER (effective_at >= TIMESTAMP '2025-10-31 06:00:00') = 0)::BIGINT AS recency
    FROM recent
)
SELECT test_name, checked_rows, failures, failures = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME test_name VALUE failures)
