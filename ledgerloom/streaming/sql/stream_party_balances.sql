SELECT party,
    count(*) AS changes,
    coalesce(sum(change_to_initial_amount), 0) AS net_initial_amount,
    coalesce(sum(change_to_holding_fees_rate), 0) AS net_fee_rate,
    min(effective_at) AS first_at,
    max(effective_at) AS last_at
FROM fact_balance_changes
WHERE party IS NOT NULL
GROUP BY party
