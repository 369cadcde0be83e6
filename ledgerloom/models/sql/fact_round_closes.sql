SELECT TRY_CAST(created ->> '$.round.number' AS BIGINT) AS round_number,
    event_id, update_id, migration_id, record_time, effective_at, event_index,
    TRY_CAST(config ->> 'amuletToIssuePerYear' AS DECIMAL(38, 10)) AS amulet_to_issue_per_year,
    TRY_CAST(config ->> 'validatorRewardPercentage' AS DECIMAL(38, 10))
        AS validator_reward_percentage,
    TRY_CAST(config ->> 'appRewardPercentage' AS DECIMAL(38, 10)) AS app_reward_percentage,
    TRY_CAST(config ->> 'validatorRewardCap' AS DECIMAL(38, 10)) AS validator_reward_cap,
    TRY_CAST(config ->> 'featuredAppRewardCap' AS DECIMAL(38, 10)) AS featured_app_reward_cap,
    TRY_CAST(config ->> 'unfeaturedAppRewardCap' AS DECIMAL(38, 10)) AS unfeatured_app_reward_cap,
    TRY_CAST(config ->> 'optValidatorFaucetCap' AS DECIMAL(38, 10)) AS validator_faucet_cap,
    TRY_CAST(created ->> 'amuletPrice' AS DECIMAL(38, 10)) AS amulet_price_usd,
    TRY_CAST(created ->> '$.tickDuration.microseconds' AS BIGINT) AS tick_duration_microseconds,
    created ->> 'dso' AS dso_party,
    event_type, contract_id, package_name, template_id, created_at, signatories, observers,
    md5(coalesce(round_number::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS fact_mining_round_id
FROM (SELECT *, created -> 'issuanceConfig' AS config FROM parsed_events)
WHERE event_type = 'created_event' AND ends_with(template_id, 'SummarizingMiningRound')
QUALIFY row_number() OVER (
    PARTITION BY round_number ORDER BY migration_id DESC, effective_at DESC, event_id DESC
) = 1
