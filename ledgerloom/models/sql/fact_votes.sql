WITH vote AS (
    SELECT *, choice = 'DsoRules_CastVote' AS is_cast, result ->> 'voteRequest' AS vote_request_cid
    FROM parsed_events
    WHERE is_root_event AND choice IN ('DsoRules_CastVote', 'DsoRules_RequestVote')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
), companion AS (
    SELECT update_id, created AS proposal
    FROM parsed_events
    WHERE NOT is_root_event AND (
        choice IN ('DsoRules_CastVote', 'DsoRules_RequestVote')
        OR json_exists(created, '$.trackingCid')
    )
    QUALIFY row_number() OVER (
        PARTITION BY update_id ORDER BY migration_id DESC, event_index, event_id
    ) = 1
), joined AS (
    SELECT *, if(is_cast, (argument -> 'vote'), (proposal -> '$.votes[0][1]')) AS ballot
    FROM vote LEFT JOIN companion USING (update_id)
)
SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    if(is_cast, argument ->> 'requestCid', vote_request_cid) AS request_cid,
    if(is_cast, proposal ->> 'trackingCid', vote_request_cid) AS tracking_cid,
    ballot ->> 'sv' AS sv,
    MAP {'true': true, 'false': false}[ballot ->> 'accept'] AS accept,
    TRY_CAST(ballot ->> 'optCastAt' AS TIMESTAMP) AS opt_cast_at,
    nullif((ballot -> 'reason')::VARCHAR, 'null') AS reason,
    contract_id, vote_request_cid,
    md5(event_id) AS fact_vote_id
FROM joined
