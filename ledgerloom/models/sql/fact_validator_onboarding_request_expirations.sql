SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    if(choice = 'SvOnboardingRequest_Expire', 'contract_consumed', 'dso_initiated')
        AS expiration_type,
    argument ->> 'cid' AS expired_request_cid,
    argument ->> 'sv' AS sv_party,
    coalesce(argument ->> 'cid', contract_id) AS onboarding_request_contract_id,
    json_normalize(result)::JSON ->> '$' AS exercise_result,
    acting_parties, child_event_ids, consuming, event_type, contract_id, package_name, template_id,
    interface_id,
    md5(event_id) AS fact_sv_onboarding_expiration_id
FROM parsed_events
WHERE choice IN ('DsoRules_ExpireSvOnboardingRequest', 'SvOnboardingRequest_Expire')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
