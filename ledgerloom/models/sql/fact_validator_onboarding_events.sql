SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    if(choice = 'DsoRules_OnboardValidator', 'validator', 'super_validator') AS onboarding_type,
    coalesce(argument ->> 'validator', argument ->> 'newSvParty') AS validator_party,
    coalesce(argument ->> 'validator', argument ->> 'newSvName') AS validator_name,
    argument ->> 'contactPoint' AS contact_point,
    argument ->> 'sponsor' AS sponsor,
    argument ->> 'version' AS version,
    result ->> 'validatorLicense' AS validator_license,
    argument ->> 'newParticipantId' AS sv_participant_id,
    argument ->> 'newSvParty' AS sv_party,
    argument ->> 'newSvName' AS sv_name,
    TRY_CAST(argument ->> 'newSvRewardWeight' AS DECIMAL(38, 10)) AS sv_reward_weight,
    argument ->> 'reason' AS sv_onboarding_reason,
    result ->> 'onboardingConfirmed' AS sv_onboarding_confirmed,
    acting_parties, child_event_ids, consuming, event_type, contract_id, package_name, template_id,
    interface_id,
    md5(event_id) AS fact_validator_onboarding_event_id
FROM parsed_events
WHERE choice IN ('DsoRules_OnboardValidator', 'DsoRules_ConfirmSvOnboarding')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
