SELECT locked.event_id AS lock_event_id,
    unlocked.event_id AS unlock_event_id,
    locked_amulet_contract_id, amulet_owner, lock_holders,
    locked.effective_at AS locked_at,
    lock_expires_at,
    unlocked.effective_at AS unlocked_at,
    locked_amount, unlocked_amount, amount_created_at_round, locked.rate_per_round,
    unlock_action, unlock_reason, tx_kind,
    amulet_price AS unlock_amulet_price,
    round_number AS unlock_round_number,
    created_amulet_contract_id,
    CASE
        WHEN unlocked_at IS NOT NULL THEN 'unlocked'
        WHEN lock_expires_at < TIMESTAMP '2025-11-01' THEN 'expired'
        ELSE 'locked'
    END AS lock_status,
    (unlocked_at::DATE - locked_at::DATE)::INT AS days_locked_before_unlock,
    CASE WHEN unlocked_at IS NULL AND lock_expires_at >= TIMESTAMP '2025-11-01'
        THEN DATE '2025-11-01' - locked_at::DATE
    END::INT AS days_locked_current,
    (lock_expires_at < coalesce(unlocked_at, TIMESTAMP '2025-11-01')) IS TRUE
        AS was_unlocked_after_expiry,
    coalesce(unlocked_at, locked_at) AS most_recent_activity,
    created_at, signatories, observers,
    md5(locked.event_id) AS ez_amulet_lock_lifecycle_id
FROM fact_amulet_locks AS locked
LEFT JOIN fact_amulet_unlocks AS unlocked USING (locked_amulet_contract_id)
