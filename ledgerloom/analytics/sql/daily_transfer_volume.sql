SELECT effective_at::DATE AS effective_date,
    count(DISTINCT event_id) AS transfers,
    count(*) AS outputs,
    count(*) - count(priced.amount_usd) AS unpriced_outputs,
    count(DISTINCT sender) AS senders,
    count(DISTINCT receiver) AS receivers,
    sum(priced.amount) AS amount,
    sum(priced.amount_usd) AS amount_usd,
    sum(sum(priced.amount)) OVER (ORDER BY effective_date RANGE INTERVAL 6 DAY PRECEDING)
        AS amount_7d
FROM ez_token_transfers AS priced
GROUP BY effective_date
