WITH stored AS (
    SELECT *, json_normalize(TRY_CAST(event_json AS JSON))::JSON AS doc FROM ledger_events
), record AS (
    SELECT 'fact_transfers' AS model, event_id,
        unnest(range(len(doc -> '$.choice_argument.transfer.outputs[*]')))::VARCHAR AS second_key
    FROM stored
    WHERE choice = 'AmuletRules_Transfer'
    UNION ALL
    SELECT 'fact_balance_changes', event_id,
        unnest((doc -> '$.exercise_result.summary.balanceChanges[*]')) ->> '$[0]'
    FROM stored
)
SELECT model, event_id, second_key, count(*) AS n_records
FROM record
GROUP BY ALL
HAVING count(*) > 1
