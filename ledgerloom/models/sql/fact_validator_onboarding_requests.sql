SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    argument ->> 'candidateName' AS candidate_name,
    argument ->> 'candidateParticipantId' AS candidate_participant_id,
    argument ->> 'candidateParty' AS candidate_party,
    argument ->> 'sponsor' AS sponsor,
    argument ->> 'token' AS onboarding_token,
    result ->> 'onboardingRequest' AS onboarding_request_contract_id,
    acting_parties, child_event_ids, consuming, event_type, contract_id, package_name, template_id,
    interface_id,
    md5(event_id) AS fact_sv_onboarding_request_id
FROM parsed_events
WHERE choice = 'DsoRules_StartSvOnboarding'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
