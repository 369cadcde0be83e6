WITH leg AS (
    SELECT exchange_name, effective_at, amount, amount_usd, 1 AS sign
    FROM ez_cex_flows WHERE direction = 'deposit'
    UNION ALL
    SELECT exchange_name, effective_at, amount, amount_usd, -1
    FROM ez_cex_flows WHERE direction IN ('withdrawal', 'inter_exchange_transfer')
    UNION ALL
    SELECT inter_exchange_transfer_receiving_exchange, effective_at, amount, amount_usd, 1
    FROM ez_cex_flows WHERE direction = 'inter_exchange_transfer'
)
SELECT exchange_name, effective_at::DATE AS effective_date,
    coalesce(sum(amount) FILTER (sign = 1), 0) AS inflow,
    coalesce(sum(amount) FILTER (sign = -1), 0) AS outflow,
    inflow - outflow AS net_flow,
    coalesce(sum(sign * amount_usd), 0) AS net_flow_usd,
    count(*) - count(amount_usd) AS unpriced_flows,
    sum(net_flow) OVER (PARTITION BY exchange_name ORDER BY effective_date) AS cumulative_net_flow
FROM leg
WHERE exchange_name IS NOT NULL
GROUP BY exchange_name, effective_date
