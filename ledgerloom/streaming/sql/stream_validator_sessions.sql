WITH report AS (
    SELECT validator_party, effective_at,
        effective_at - lag(effective_at) OVER (PARTITION BY validator_party ORDER BY effective_at)
            AS pause
    FROM fact_validator_activity
    WHERE validator_party IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY validator_party ORDER BY effective_at) AS session_no
    FROM report
)
SELECT validator_party, min(effective_at) AS session_start, max(effective_at) AS session_end,
    count(*) AS reports
FROM numbered
GROUP BY validator_party, session_no
