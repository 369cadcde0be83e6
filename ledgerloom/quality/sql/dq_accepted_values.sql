WITH record AS (
    SELECT 'fact_validator_activity' AS model, 'validator_type' AS column_name,
        validator_type AS value_field, ['validator', 'super_validator'] AS accepted
    FROM fact_validator_activity
    UNION ALL
    SELECT 'fact_validator_onboarding_events', 'onboarding_type',
        onboarding_type, ['validator', 'super_validator']
    FROM fact_validator_onboarding_events
    UNION ALL
    SELECT 'fact_validator_onboarding_request_expirations', 'expiration_type',
        expiration_type, ['dso_initiated', 'contract_consumed']
    FROM fact_validator_onboarding_request_expirations
    UNION ALL
    SELECT 'fact_transfers', 'choice', choice, ['AmuletRules_Transfer'] FROM fact_transfers
    UNION ALL
    SELECT 'ez_cex_flows', 'direction',
        direction, ['deposit', 'withdrawal', 'internal_transfer', 'inter_exchange_transfer']
    FROM ez_cex_flows
    UNION ALL
    SELECT 'address_labels', 'blockchain', blockchain, ['quorvane'] FROM address_labels
    UNION ALL
    SELECT 'native_prices', 'blockchain', blockchain, ['quorvane'] FROM native_prices
)
SELECT model, column_name, value_field, count(*) AS n_records,
    list_contains(accepted, value_field) AS is_accepted
FROM record
WHERE value_field IS NOT NULL
GROUP BY ALL
