SELECT transfer.*,
    coalesce(payer.label, payee.label) AS exchange_name,
    CASE
        WHEN payee.address IS NULL THEN 'withdrawal'
        WHEN payer.address IS NULL THEN 'deposit'
        WHEN payer.label = payee.label THEN 'internal_transfer'
        WHEN payer.label <> payee.label THEN 'inter_exchange_transfer'
    END AS direction,
    if(direction = 'inter_exchange_transfer', payee.label, NULL)
        AS inter_exchange_transfer_receiving_exchange
FROM ez_token_transfers AS transfer
LEFT JOIN exchange_addresses AS payer ON payer.address = sender
LEFT JOIN exchange_addresses AS payee ON payee.address = receiver
WHERE coalesce(payer.address, payee.address) IS NOT NULL
