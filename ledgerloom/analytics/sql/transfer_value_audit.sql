SELECT event_id, effective_at, sender,
    list_sum([0] || [
        TRY_CAST(summary ->> member AS DECIMAL(38, 10))
        FOR member IN ['inputAmuletAmount', 'inputAppRewardAmount', 'inputValidatorRewardAmount']
    ]) AS value_in,
    coalesce(list_sum([TRY_CAST(output ->> 'amount' AS DECIMAL(38, 10)) FOR output IN outputs]), 0)
        AS paid_out,
    coalesce(list_sum(output_fees), 0) + list_sum([0] || [
        TRY_CAST(summary ->> member AS DECIMAL(38, 10))
        FOR member IN ['holdingFees', 'senderChangeFee']
    ]) AS fees,
    coalesce(TRY_CAST(summary ->> 'senderChangeAmount' AS DECIMAL(38, 10)), 0) AS sender_change,
    value_in - paid_out - fees - sender_change AS residual
FROM transfer_events
WHERE residual <> 0
