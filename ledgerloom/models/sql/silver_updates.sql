SELECT update_id, migration_id, record_time,
    TRY_CAST(doc ->> 'effective_at' AS TIMESTAMP) AS effective_at,
    doc ->> 'synchronizer_id' AS synchronizer_id,
    doc ->> 'workflow_id' AS workflow_id,
    TRY_CAST(doc -> 'root_event_ids' AS VARCHAR[]) AS root_event_ids,
    CASE json_type(doc, 'events_by_id')
        WHEN 'OBJECT' THEN list_sort(json_keys(doc, 'events_by_id'))
    END AS event_ids,
    len(event_ids)::INT AS event_count,
    inserted_timestamp AS loaded_at
FROM latest_deliveries
