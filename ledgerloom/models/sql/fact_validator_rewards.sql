SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties,
    TRY_CAST(argument ->> '$.context.issuingMiningRounds[0][0].number' AS BIGINT) AS mining_round,
    argument ->> '$.transfer.sender' AS validator_party,
    TRY_CAST(meta ->> '$."amulet.ledger.example/validator-rewards"' AS DECIMAL(38, 10))
        AS reward_amount,
    TRY_CAST(meta ->> '$."ledger.example/burned"' AS DECIMAL(38, 10)) AS burned_amount,
    reward_amount - burned_amount AS net_reward_amount,
    TRY_CAST(result ->> '$.round.number' AS BIGINT) AS round_number,
    contract_id,
    md5(event_id) AS fact_validator_reward_id
FROM (SELECT *, result -> '$.meta.values' AS meta FROM parsed_events)
WHERE choice = 'AmuletRules_Transfer'
    AND json_exists(meta, '$."amulet.ledger.example/validator-rewards"')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
