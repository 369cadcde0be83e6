SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    (place - 1)::INT AS output_index,
    sender,
    provider,
    coalesce(output ->> 'receiver', sender) AS receiver,
    coalesce(TRY_CAST(output ->> 'amount' AS DECIMAL(38, 10)), 0) AS amount,
    TRY_CAST(output ->> 'receiverFeeRatio' AS DECIMAL(38, 10)) AS receiver_fee_ratio,
    nullif((output -> 'lock')::VARCHAR, 'null') AS lock_json,
    tx_kind,
    md5(event_id || '-' || (place - 1)) AS fact_transfer_id
FROM transfer_events, unnest(outputs) WITH ORDINALITY AS listed(output, place)
