WITH reporting AS (
    SELECT *, TRY_CAST(result -> '$.summary.balanceChanges' AS JSON[]) AS pairs
    FROM parsed_events
    WHERE json_exists(result, '$.summary.balanceChanges')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
)
SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties,
    json_normalize(pair)::JSON ->> '$[0]' AS party,
    TRY_CAST(pair ->> '$[1].changeToHoldingFeesRate' AS DECIMAL(38, 10))
        AS change_to_holding_fees_rate,
    TRY_CAST(pair ->> '$[1].changeToInitialAmountAsOfRoundZero' AS DECIMAL(38, 10))
        AS change_to_initial_amount,
    TRY_CAST(result ->> '$.summary.amuletPrice' AS DECIMAL(38, 10)) AS amulet_price,
    md5(event_id || '-' || coalesce(party, '_dbt_utils_surrogate_key_null_'))
        AS fact_balance_change_id
FROM reporting, unnest(pairs) WITH ORDINALITY AS listed(pair, place)
QUALIFY row_number() OVER (PARTITION BY event_id, party ORDER BY place DESC) = 1
