SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, is_root_event,
    event_type, choice, consuming, contract_id, template_id, package_name, interface_id,
    acting_parties, signatories, observers, child_event_ids, created_at,
    nullif(argument::VARCHAR, 'null') AS choice_argument,
    nullif(result::VARCHAR, 'null') AS exercise_result,
    nullif(created::VARCHAR, 'null') AS create_arguments,
    md5(event_id) AS fact_event_id
FROM parsed_events
