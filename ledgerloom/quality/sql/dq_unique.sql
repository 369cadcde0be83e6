WITH created_round AS (
    SELECT if(ends_with(template_id, 'IssuingMiningRound'), 'round_open', 'round_close') AS phase,
        TRY_CAST(created ->> '$.round.number' AS BIGINT)::VARCHAR
    FROM parsed_events
    WHERE event_type = 'created_event'
        AND regexp_matches(template_id, '(Issuing|Summarizing)MiningRound$')
    QUALIFY row_number() OVER (PARTITION BY phase, event_id ORDER BY migration_id DESC) = 1
), record AS (
    SELECT 'update_id' AS check_name, update_id AS unique_field FROM latest_deliveries
    UNION ALL
    SELECT 'address', address FROM silver_labels WHERE NOT is_deleted
    UNION ALL
    SELECT * FROM created_round
)
SELECT check_name, unique_field, count(*) AS n_records
FROM record
WHERE unique_field IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
