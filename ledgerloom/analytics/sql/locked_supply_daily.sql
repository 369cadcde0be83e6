WITH period AS (
    SELECT lock_event_id, amulet_owner, locked_amount AS amount,
        locked_at::DATE AS starts, lock_expires_at::DATE AS expires, min(unlocked_at)::DATE AS ends
    FROM ez_amulet_lock_lifecycle
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(starts), max(greatest(starts, ends)), INTERVAL 1 DAY))::DATE
        AS supply_date
    FROM period
)
SELECT supply_date,
    count(lock_event_id) AS open_locks,
    count(DISTINCT amulet_owner) AS owners,
    coalesce(sum(amount), 0) AS locked_amount,
    coalesce(sum(amount) FILTER (expires <= supply_date), 0) AS overdue_amount
FROM calendar
LEFT JOIN period ON starts <= supply_date AND (ends IS NULL OR ends > supply_date)
GROUP BY supply_date
