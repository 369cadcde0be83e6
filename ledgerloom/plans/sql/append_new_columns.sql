WITH loaded AS (
    SELECT event_id, effective_at,
        argument ->> '$.transfer.sender' AS sender,
        argument ->> '$.transfer.provider' AS provider,
        nullif(json_array_length(argument, '$.transfer.outputs'), 0)::INT AS num_outputs,
        TRY_CAST(result ->> '$.round.number' AS BIGINT) AS round_number,
        result ->> '$.meta.values."ledger.example/tx-kind"' AS tx_kind,
        modified_timestamp >= TIMESTAMP '2025-10-10' AS is_second
    FROM parsed_events
    WHERE choice = 'AmuletRules_Transfer'
    QUALIFY row_number() OVER (PARTITION BY event_id, is_second ORDER BY migration_id DESC) = 1
)
SELECT event_id,
    last(effective_at ORDER BY is_second) AS effective_at,
    last(sender ORDER BY is_second) AS sender,
    max(provider) FILTER (NOT is_second) AS provider,
    last(num_outputs ORDER BY is_second) AS num_outputs,
    max(round_number) FILTER (is_second) AS round_number,
    max(tx_kind) FILTER (is_second) AS tx_kind
FROM loaded
GROUP BY event_id
