WITH recount AS (
    SELECT tracking_cid AS vote_request_cid, sum(cast_ballots) AS cast_ballots,
        count(*) FILTER (accept) AS ayes, count(*) FILTER (NOT accept) AS noes
    FROM standing_votes
    GROUP BY ALL
), closed AS (
    SELECT coalesce(tracking_cid, request_cid) AS vote_request_cid, outcome,
        effective_at AS closed_at, accept_votes, reject_votes
    FROM fact_vote_results
    QUALIFY row_number() OVER (PARTITION BY vote_request_cid ORDER BY effective_at, event_id) = 1
)
SELECT event_id, vote_request_cid, requester, action, effective_at AS requested_at,
    coalesce(cast_ballots, 0)::BIGINT AS ballots,
    coalesce(ayes, 0) AS accepts,
    coalesce(noes, 0) AS rejects,
    outcome, closed_at,
    accept_votes = accepts AND reject_votes = rejects AS tally_matches
FROM fact_vote_requests
LEFT JOIN recount USING (vote_request_cid)
LEFT JOIN closed USING (vote_request_cid)
