WITH delivered AS (
    SELECT *, event_json::JSON -> '$.choice_argument.transfer' AS transfer
    FROM silver_events
    WHERE choice = 'AmuletRules_Transfer'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC, update_id DESC) = 1
), paid AS (
    SELECT event_id, (place - 1)::INT AS output_index, migration_id, effective_at,
        transfer ->> 'sender' AS sender,
        coalesce(output ->> 'receiver', sender) AS receiver,
        coalesce(TRY_CAST(output ->> 'amount' AS DECIMAL(38, 10)), 0) AS amount
    FROM delivered, unnest((transfer -> '$.outputs[*]')) WITH ORDINALITY AS listed(output, place)
)
SELECT paid.*,
    round(amount * price, 2)::DECIMAL(38, 2) AS amount_usd,
    coalesce(payer.label, payee.label) AS exchange_name,
    CASE
        WHEN payee.address IS NULL THEN 'withdrawal'
        WHEN payer.address IS NULL THEN 'deposit'
        WHEN payer.label = payee.label THEN 'internal_transfer'
        WHEN payer.label <> payee.label THEN 'inter_exchange_transfer'
    END AS direction,
    if(direction = 'inter_exchange_transfer', payee.label, NULL)
        AS inter_exchange_transfer_receiving_exchange
FROM paid
LEFT JOIN ez_prices_hourly ON price_hour = date_trunc('hour', effective_at)
LEFT JOIN exchange_addresses AS payer ON payer.address = sender
LEFT JOIN exchange_addresses AS payee ON payee.address = receiver
WHERE coalesce(payer.address, payee.address) IS NOT NULL
