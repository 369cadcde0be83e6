WITH unlock AS (
    SELECT *
    FROM parsed_events
    WHERE is_root_event AND choice IN ('LockedAmulet_Unlock', 'LockedAmulet_OwnerExpireLock')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
), token AS (
    SELECT update_id AS token_update, contract_id AS token_id, created AS token_json,
        created_at AS amulet_created_at
    FROM parsed_events
    WHERE event_type = 'created_event' AND ends_with(template_id, ':Amulet')
    QUALIFY row_number() OVER (
        PARTITION BY update_id, contract_id ORDER BY migration_id DESC, event_id
    ) = 1
)
SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties,
    if(choice = 'LockedAmulet_Unlock', 'unlock', 'expire_lock') AS unlock_action,
    argument ->> 'openRoundCid' AS open_round_cid,
    result ->> '$.amuletSum.amulet' AS unlocked_amulet_cid,
    TRY_CAST(result ->> '$.amuletSum.amuletPrice' AS DECIMAL(38, 10)) AS amulet_price,
    TRY_CAST(result ->> '$.amuletSum.round.number' AS BIGINT) AS round_number,
    result ->> '$.meta.values."ledger.example/reason"' AS unlock_reason,
    result ->> '$.meta.values."ledger.example/tx-kind"' AS tx_kind,
    TRY_CAST(token_json ->> '$.amount.initialAmount' AS DECIMAL(38, 10)) AS unlocked_amount,
    TRY_CAST(token_json ->> '$.amount.createdAt.number' AS BIGINT) AS created_at_round,
    TRY_CAST(token_json ->> '$.amount.ratePerRound.rate' AS DECIMAL(38, 10)) AS rate_per_round,
    token_json ->> 'owner' AS owner,
    amulet_created_at,
    event_type,
    contract_id AS locked_amulet_contract_id,
    consuming,
    token_id AS created_amulet_contract_id,
    md5(event_id) AS fact_amulet_unlocks_id
FROM unlock
LEFT JOIN token ON token_update = update_id AND token_id = (result ->> '$.amuletSum.amulet')
