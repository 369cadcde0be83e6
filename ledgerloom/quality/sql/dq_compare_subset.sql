WITH actual AS (
    SELECT update_id, receiver AS party, amount FROM fact_transfers WHERE lock_json IS NOT NULL
), expected AS (
    SELECT update_id, amulet_owner, locked_amount FROM fact_amulet_locks
)
SELECT 'in_actual_not_in_expected' AS which_diff, * FROM (FROM actual EXCEPT FROM expected)
UNION ALL
SELECT 'in_expected_not_in_actual', * FROM (FROM expected EXCEPT FROM actual)
