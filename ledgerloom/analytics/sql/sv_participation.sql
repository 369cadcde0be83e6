WITH mention AS (
    SELECT event_id, action, effective_at, 'accept' AS stance, unnest(accepted_svs) AS sv_name
    FROM fact_vote_results
    UNION ALL
    SELECT event_id, action, effective_at, 'reject', unnest(rejected_svs) FROM fact_vote_results
    UNION ALL
    SELECT event_id, action, effective_at, 'abstain', unnest(abstaining_svs) FROM fact_vote_results
)
SELECT sv_name, action, count(DISTINCT event_id) AS closings,
    count(DISTINCT event_id) FILTER (stance = 'accept') AS accepts,
    count(DISTINCT event_id) FILTER (stance = 'reject') AS rejects,
    count(DISTINCT event_id) FILTER (stance = 'abstain') AS abstentions,
    count(DISTINCT event_id) FILTER (stance <> 'abstain') / closings AS turnout,
    max(effective_at) FILTER (stance <> 'abstain') AS last_voted_closing_at
FROM mention
WHERE sv_name IS NOT NULL
GROUP BY sv_name, action
