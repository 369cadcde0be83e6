SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties, sender, provider,
    CASE WHEN len(outputs) > 0 THEN list_filter(
        [coalesce(output ->> 'receiver', sender) FOR output IN outputs],
        lambda receiver: receiver IS NOT NULL
    ) END AS receivers,
    TRY_CAST(summary ->> 'senderChangeFee' AS DECIMAL(38, 10)) AS sender_change_fee,
    TRY_CAST(summary ->> 'holdingFees' AS DECIMAL(38, 10)) AS holding_fees,
    nullif(len(outputs), 0)::INT AS num_outputs,
    list_sum([TRY_CAST(output ->> 'receiverFeeRatio' AS DECIMAL(38, 10)) FOR output IN outputs])
        AS total_receiver_fee_ratio,
    list_sum(output_fees) AS total_output_fees,
    TRY_CAST(summary ->> 'amuletPrice' AS DECIMAL(38, 10)) AS amulet_price,
    TRY_CAST(summary ->> 'inputAmuletAmount' AS DECIMAL(38, 10)) AS input_amulet_amount,
    TRY_CAST(summary ->> 'senderChangeAmount' AS DECIMAL(38, 10)) AS sender_change_amount,
    argument ->> 'expectedDso' AS expected_dso,
    argument ->> '$.context.featuredAppRight' AS featured_app_right,
    argument ->> '$.context.openMiningRound' AS open_mining_round,
    TRY_CAST(result ->> '$.round.number' AS BIGINT) AS round_number,
    result ->> 'senderChangeAmulet' AS sender_change_amulet,
    tx_kind, contract_id, template_id, consuming,
    md5(event_id) AS fact_transfer_summary_id
FROM transfer_events
