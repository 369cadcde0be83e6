SELECT provider, effective_at::DATE AS effective_date,
    count(*) AS transfers,
    sum(for_outputs) AS output_fees,
    sum(for_change) AS sender_change_fees,
    sum(for_holding) AS holding_fees,
    sum(for_outputs + for_change + for_holding) AS total_fees,
    sum((for_outputs + for_change + for_holding)::DOUBLE * coalesce(amulet_price, 0))
        AS total_fees_usd
FROM (
    SELECT *,
        coalesce(total_output_fees, 0) AS for_outputs,
        coalesce(sender_change_fee, 0) AS for_change,
        coalesce(holding_fees, 0) AS for_holding
    FROM fact_transfer_summary
)
GROUP BY ALL
