WITH held AS (
    SELECT *, date_diff('microsecond', locked_at, unlocked_at) / 3.6e9 AS hours
    FROM ez_amulet_lock_lifecycle
    QUALIFY row_number() OVER (PARTITION BY lock_event_id ORDER BY unlocked_at) = 1
)
SELECT holder,
    count(*) AS locks,
    count(*) FILTER (lock_status = 'unlocked') AS unlocked,
    count(*) FILTER (lock_status = 'expired') AS expired,
    count(*) FILTER (lock_status = 'locked') AS still_locked,
    count(*) FILTER (lock_status = 'unlocked' AND was_unlocked_after_expiry) AS unlocked_late,
    coalesce(sum(locked_amount), 0) AS locked_amount,
    avg(hours) AS mean_hours,
    median(hours) AS median_hours
FROM held, unnest(list_distinct(lock_holders)) AS listed(holder)
GROUP BY holder
