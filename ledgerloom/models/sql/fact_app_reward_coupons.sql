SELECT event_id, update_id, migration_id, record_time, effective_at, event_index,
    TRY_CAST(created ->> 'amount' AS DECIMAL(38, 10)) AS coupon_amount,
    created ->> 'provider' AS app_provider,
    created ->> 'beneficiary' AS beneficiary,
    MAP {'true': true, 'false': false}[created ->> 'featured'] AS is_featured_app,
    TRY_CAST(created ->> '$.round.number' AS BIGINT) AS round_number,
    created ->> 'dso' AS dso_party,
    event_type,
    contract_id AS coupon_contract_id,
    package_name, template_id, created_at, signatories, observers,
    md5(event_id) AS fact_app_reward_coupon_id
FROM parsed_events
WHERE event_type = 'created_event' AND ends_with(template_id, 'AppRewardCoupon')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
