WITH counted AS (
    SELECT 'fact_transfers' AS model, count(*) AS checked_rows,
        ['sender', 'provider', 'receiver', 'amount'] AS names,
        [count(sender), count(provider), count(receiver), count(amount)] AS filled
    FROM fact_transfers
    UNION ALL
    SELECT 'fact_transfer_summary', count(*), ['sender'], [count(sender)] FROM fact_transfer_summary
    UNION ALL
    SELECT 'fact_balance_changes', count(*), ['party'], [count(party)] FROM fact_balance_changes
    UNION ALL
    SELECT 'ez_cex_flows', count(*),
        ['exchange_name', 'direction'], [count(exchange_name), count(direction)]
    FROM ez_cex_flows
    UNION ALL
    SELECT 'fact_vote_requests', count(*), ['requester'], [count(requester)] FROM fact_vote_requests
    UNION ALL
    SELECT 'fact_votes', count(*), ['sv', 'vote_request_cid'], [count(sv), count(vote_request_cid)]
    FROM fact_votes
    UNION ALL
    SELECT 'fact_vote_results', count(*),
        ['request_cid', 'outcome'], [count(request_cid), count(outcome)]
    FROM fact_vote_results
    UNION ALL
    SELECT 'fact_validator_offboarding_events', count(*),
        ['offboarded_sv_party'], [count(offboarded_sv_party)]
    FROM fact_validator_offboarding_events
    UNION ALL
    SELECT 'ez_prices_hourly', count(*), ['symbol', 'price'], [count(symbol), count(price)]
    FROM ez_prices_hourly
)
SELECT model, column_name, checked_rows, checked_rows - filled[place] AS failing_rows,
    failing_rows = 0 AS passed
FROM counted, unnest(names) WITH ORDINALITY AS listed(column_name, place)
