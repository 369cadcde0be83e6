SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties,
    argument ->> 'requester' AS requester,
    TRY_CAST(argument ->> 'targetEffectiveAt' AS TIMESTAMP) AS target_effective_at,
    TRY_CAST(argument ->> '$.voteRequestTimeout.microseconds' AS BIGINT)
        AS vote_timeout_microseconds,
    argument ->> '$.action.tag' AS action,
    argument ->> '$.action.value.dsoAction.tag' AS dso_action,
    nullif((argument -> '$.action.value.dsoAction.value')::VARCHAR, 'null') AS dso_action_value,
    argument ->> '$.action.value.amuletRulesAction.tag' AS amulet_rules_action,
    nullif((argument -> '$.action.value.amuletRulesAction.value')::VARCHAR, 'null')
        AS amulet_rules_value,
    argument ->> '$.reason.body' AS reason_body,
    argument ->> '$.reason.url' AS reason_url,
    result ->> 'voteRequest' AS vote_request_cid,
    contract_id,
    md5(event_id) AS fact_vote_request_id
FROM parsed_events
WHERE choice = 'DsoRules_RequestVote'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
