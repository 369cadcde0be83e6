SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties[1] AS validator_party,
    if(choice = 'ValidatorLicense_ReportActive', 'super_validator', 'validator') AS validator_type,
    argument ->> 'openRoundCid' AS open_round_cid,
    argument ->> 'closedRoundCid' AS closed_round_cid,
    result ->> 'couponCid' AS coupon_cid,
    result ->> 'licenseCid' AS license_cid,
    contract_id, template_id,
    md5(event_id) AS fact_validator_activity_id
FROM parsed_events
WHERE choice IN (
    'ValidatorLicense_ReportActive', 'ValidatorLicense_RecordValidatorLivenessActivity'
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
