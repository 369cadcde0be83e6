-- The last ballot of each super validator on each proposal.
SELECT tracking_cid, sv, accept, count(*) OVER (PARTITION BY tracking_cid, sv) AS cast_ballots
FROM fact_votes
WHERE tracking_cid IS NOT NULL AND sv IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tracking_cid, sv ORDER BY effective_at DESC, event_index DESC, event_id DESC
) = 1
