SELECT event_id AS lock_event_id, locked_amulet_contract_id, amulet_owner, locked_amount,
    effective_at AS locked_at, lock_expires_at
FROM fact_amulet_locks
WHERE locked_amulet_contract_id NOT IN (
    SELECT contract_id
    FROM ledger_events
    WHERE choice IN ('LockedAmulet_Unlock', 'LockedAmulet_OwnerExpireLock')
)
