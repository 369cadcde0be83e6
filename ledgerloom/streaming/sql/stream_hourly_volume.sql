SELECT date_trunc('hour', effective_at) AS window_start, provider,
    count(DISTINCT event_id) AS transfers,
    count(*) AS outputs,
    sum(paid.amount) AS amount,
    max(paid.amount) AS max_amount
FROM fact_transfers AS paid
GROUP BY ALL
