SELECT event.key AS event_id, update_id, migration_id, record_time,
    TRY_CAST(doc ->> 'effective_at' AS TIMESTAMP) AS effective_at,
    TRY_CAST(replace(replace(event.key, update_id, ''), ':', '') AS BIGINT) AS event_index,
    list_contains(doc ->> '$.root_event_ids[*]', event.key) AS is_root_event,
    event.value ->> 'choice' AS choice,
    event.value ->> 'contract_id' AS contract_id,
    event.value::VARCHAR AS event_json,
    inserted_timestamp AS loaded_at
FROM latest_deliveries, json_each(doc, '$.events_by_id') AS event
WHERE json_type(doc, 'events_by_id') = 'OBJECT'
