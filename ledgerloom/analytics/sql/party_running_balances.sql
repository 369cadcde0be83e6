SELECT party, event_id, effective_at,
    count(*) OVER so_far AS entry_no,
    change_to_initial_amount,
    sum(coalesce(change_to_initial_amount, 0)) OVER so_far AS running_initial_amount,
    sum(coalesce(change_to_holding_fees_rate, 0)) OVER so_far AS running_fee_rate
FROM fact_balance_changes
WHERE party IS NOT NULL
WINDOW so_far AS (PARTITION BY party ORDER BY effective_at, update_id, event_index, event_id)
