SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    argument ->> 'sv' AS offboarded_sv_party,
    result ->> 'newDsoRules' AS new_dso_rules_contract_id,
    acting_parties, child_event_ids, consuming, event_type, contract_id, package_name, template_id,
    interface_id,
    md5(event_id) AS fact_validator_offboarding_event_id
FROM parsed_events
WHERE choice = 'DsoRules_OffboardSv'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
