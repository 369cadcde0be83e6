-- Each transfer at its highest migration, with its outputs and the fees that belong to them.
SELECT *,
    argument ->> '$.transfer.sender' AS sender,
    argument ->> '$.transfer.provider' AS provider,
    result ->> '$.meta.values."ledger.example/tx-kind"' AS tx_kind,
    result -> 'summary' AS summary,
    TRY_CAST(argument -> '$.transfer.outputs' AS JSON[]) AS outputs,
    [TRY_CAST(fee AS DECIMAL(38, 10)) FOR fee IN summary ->> '$.outputFees[*]'][:len(outputs)]
        AS output_fees
FROM parsed_events
WHERE choice = 'AmuletRules_Transfer'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
