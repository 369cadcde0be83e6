SELECT event_id, update_id, migration_id, record_time, effective_at, event_index,
    TRY_CAST(created ->> '$.amulet.amount.initialAmount' AS DECIMAL(38, 10)) AS locked_amount,
    TRY_CAST(created ->> '$.amulet.amount.createdAt.number' AS BIGINT) AS amount_created_at_round,
    TRY_CAST(created ->> '$.amulet.amount.ratePerRound.rate' AS DECIMAL(38, 10)) AS rate_per_round,
    created ->> '$.amulet.owner' AS amulet_owner,
    nullif((created -> 'lock')::VARCHAR, 'null') AS lock_details,
    TRY_CAST(created ->> '$.lock.expiresAt' AS TIMESTAMP) AS lock_expires_at,
    TRY_CAST(created -> '$.lock.holders' AS VARCHAR[]) AS lock_holders,
    contract_id AS locked_amulet_contract_id,
    created_at, signatories, observers, package_name, template_id,
    md5(event_id) AS fact_lock_id
FROM parsed_events
WHERE event_type = 'created_event' AND ends_with(template_id, 'LockedAmulet')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
