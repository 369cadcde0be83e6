WITH request AS (
    SELECT *,
        row_number() OVER (PARTITION BY candidate_party ORDER BY effective_at, event_id) AS attempt
    FROM fact_validator_onboarding_requests
), application AS (
    SELECT request.event_id AS request_event_id,
        admission.event_id AS onboarding_event_id,
        coalesce(sv_party, admission.validator_party, candidate_party) AS validator_party,
        coalesce(admission.validator_name, candidate_name) AS validator_name,
        coalesce(onboarding_type, 'super_validator') AS validator_type,
        coalesce(request.onboarding_request_contract_id, sv_onboarding_confirmed)
            AS onboarding_request_contract_id,
        request.effective_at AS request_created_at,
        request.sponsor AS request_sponsor,
        admission.effective_at AS onboarded_at,
        contact_point,
        admission.sponsor AS onboarding_sponsor,
        version, validator_license, sv_reward_weight
    FROM request
    FULL JOIN fact_validator_onboarding_events AS admission
        ON candidate_party = admission.validator_party
        AND request.contract_id = admission.contract_id
    WHERE candidate_party IS NULL OR attempt = 1
)
SELECT request_event_id, onboarding_event_id,
    expiry.event_id AS expiration_event_id,
    removal.event_id AS offboarding_event_id,
    application.* EXCLUDE (request_event_id, onboarding_event_id),
    expiry.effective_at AS expired_at,
    expiration_type,
    removal.effective_at AS offboarded_at,
    CASE
        WHEN removal.event_id IS NOT NULL THEN 'offboarded'
        WHEN onboarding_event_id IS NOT NULL THEN 'active'
        WHEN expiry.event_id IS NOT NULL THEN 'request_expired'
        ELSE 'request_pending'
    END AS validator_status,
    (onboarded_at::DATE - request_created_at::DATE)::INT AS days_from_request_to_onboarding,
    (offboarded_at::DATE - onboarded_at::DATE)::INT AS days_active_before_offboarding,
    if(offboarded_at IS NULL, DATE '2025-11-01' - onboarded_at::DATE, NULL)::INT
        AS days_active_current,
    greatest(request_created_at, onboarded_at, expired_at, offboarded_at) AS most_recent_timestamp,
    validator_status = 'active' OR rank() OVER (
        PARTITION BY validator_party, validator_name ORDER BY most_recent_timestamp DESC
    ) = 1 AS is_current
FROM application
LEFT JOIN fact_validator_onboarding_request_expirations AS expiry
    ON expiry.onboarding_request_contract_id = application.onboarding_request_contract_id
    AND expiration_type = 'dso_initiated'
LEFT JOIN fact_validator_offboarding_events AS removal ON offboarded_sv_party = validator_party
