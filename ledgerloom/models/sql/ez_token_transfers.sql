SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    output_index, sender, provider, receiver, amount AS amount_raw, amount,
    round(amount * price, 2)::DECIMAL(38, 2) AS amount_usd,
    price, symbol, decimals, true AS token_is_verified, receiver_fee_ratio, lock_json, tx_kind,
    fact_transfer_id AS ez_token_transfers_id
FROM fact_transfers
LEFT JOIN ez_prices_hourly ON price_hour = date_trunc('hour', effective_at)
