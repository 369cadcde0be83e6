WITH report AS (
    SELECT validator_party, effective_at::DATE AS day,
        date_diff('microsecond', lag(effective_at) OVER in_order, effective_at) // 1000000 AS gap,
        day - (dense_rank() OVER (PARTITION BY validator_party ORDER BY day))::INT AS streak
    FROM fact_validator_activity
    WINDOW in_order AS (PARTITION BY validator_party ORDER BY effective_at)
), streaks AS (
    SELECT validator_party, streak,
        count(*) AS reports, count(DISTINCT day) AS days, max(gap) AS gap
    FROM report
    GROUP BY ALL
), known AS (
    SELECT * FROM streaks
    UNION ALL BY NAME
    SELECT validator_party, effective_at FROM fact_validator_onboarding_events
    UNION ALL BY NAME
    SELECT validator_party, event_id AS claim, reward_amount AS gross, net_reward_amount AS net
    FROM fact_validator_rewards
)
SELECT validator_party,
    min(effective_at) AS onboarded_at,
    coalesce(sum(reports), 0)::BIGINT AS reports,
    coalesce(sum(days), 0)::BIGINT AS active_days,
    coalesce(max(days), 0) AS longest_streak_days,
    max(gap) AS longest_silence_seconds,
    count(claim) AS claims,
    coalesce(sum(gross), 0) AS reward_amount,
    coalesce(sum(net), 0) AS net_reward_amount,
    rank() OVER (ORDER BY reward_amount DESC) AS reward_rank
FROM known
WHERE validator_party IS NOT NULL
GROUP BY validator_party
