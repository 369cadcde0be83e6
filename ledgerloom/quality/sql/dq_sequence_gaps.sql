SELECT update_id, migration_id,
    lag(event_index) OVER (PARTITION BY update_id, migration_id ORDER BY event_index)
        AS prev_event_index,
    event_index,
    event_index - prev_event_index - 1 AS gap
FROM ledger_events
WHERE effective_at < TIMESTAMP '2025-10-31'
QUALIFY gap <> 0
