SELECT TRY_CAST(created ->> '$.round.number' AS BIGINT) AS round_number,
    event_id, update_id, migration_id, record_time, effective_at, event_index,
    TRY_CAST(created ->> 'opensAt' AS TIMESTAMP) AS opens_at,
    TRY_CAST(created ->> 'targetClosesAt' AS TIMESTAMP) AS target_closes_at,
    TRY_CAST(created ->> 'issuancePerFeaturedAppRewardCoupon' AS DECIMAL(38, 10))
        AS issuance_per_featured_app_coupon,
    TRY_CAST(created ->> 'issuancePerUnfeaturedAppRewardCoupon' AS DECIMAL(38, 10))
        AS issuance_per_unfeatured_app_coupon,
    TRY_CAST(created ->> 'issuancePerValidatorRewardCoupon' AS DECIMAL(38, 10))
        AS issuance_per_validator_coupon,
    TRY_CAST(created ->> 'issuancePerSvRewardCoupon' AS DECIMAL(38, 10)) AS issuance_per_sv_coupon,
    TRY_CAST(created ->> 'optIssuancePerValidatorFaucetCoupon' AS DECIMAL(38, 10))
        AS issuance_per_validator_faucet_coupon,
    created ->> 'dso' AS dso_party,
    contract_id, template_id, created_at, signatories, observers,
    md5(coalesce(round_number::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS fact_open_round_id
FROM parsed_events
WHERE event_type = 'created_event' AND ends_with(template_id, 'IssuingMiningRound')
QUALIFY row_number() OVER (
    PARTITION BY round_number ORDER BY migration_id DESC, effective_at DESC, event_id DESC
) = 1
