WITH phase AS (
    SELECT 'fact_round_opens' AS model, round_number, effective_at FROM fact_round_opens
    UNION ALL
    SELECT 'fact_round_closes', round_number, effective_at FROM fact_round_closes
)
SELECT model, round_number,
    lag(round_number) OVER (PARTITION BY model ORDER BY round_number) AS previous_round_number,
    round_number - previous_round_number - 1 AS missing_rounds
FROM phase
WHERE round_number IS NOT NULL AND effective_at < TIMESTAMP '2025-11-01' - INTERVAL 4 HOUR
QUALIFY missing_rounds <> 0
