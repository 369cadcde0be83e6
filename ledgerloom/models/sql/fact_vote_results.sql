WITH closing AS (
    SELECT *, result -> 'request' AS proposal, TRY_CAST(proposal -> 'votes' AS JSON[]) AS votes
    FROM parsed_events
    WHERE choice = 'DsoRules_CloseVoteRequest'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
), voters AS (
    SELECT event_id,
        list(pair ->> '$[0]' ORDER BY place) FILTER ((pair ->> '$[1].accept') = 'true') AS ayes,
        list(pair ->> '$[0]' ORDER BY place) FILTER ((pair ->> '$[1].accept') = 'false') AS noes
    FROM closing, unnest(votes) WITH ORDINALITY AS listed(pair, place)
    WHERE (pair ->> '$[0]') IS NOT NULL
    GROUP BY event_id
)
SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties,
    argument ->> 'requestCid' AS request_cid,
    argument ->> 'amuletRulesCid' AS amulet_rules_cid,
    argument ->> 'sv' AS closing_sv,
    result ->> '$.outcome.tag' AS outcome,
    TRY_CAST(result ->> '$.outcome.value.effectiveAt' AS TIMESTAMP) AS outcome_effective_at,
    TRY_CAST(result ->> 'completedAt' AS TIMESTAMP) AS completed_at,
    coalesce(ayes, []) AS accepted_svs,
    coalesce(noes, []) AS rejected_svs,
    TRY_CAST(result -> 'abstainingSvs' AS VARCHAR[]) AS abstaining_svs,
    TRY_CAST(result -> 'offboardedVoters' AS VARCHAR[]) AS offboarded_voters,
    proposal ->> 'trackingCid' AS tracking_cid,
    proposal ->> 'requester' AS requester,
    TRY_CAST(proposal ->> 'targetEffectiveAt' AS TIMESTAMP) AS target_effective_at,
    TRY_CAST(proposal ->> 'voteBefore' AS TIMESTAMP) AS vote_before,
    proposal ->> '$.action.tag' AS action,
    proposal ->> '$.action.value.dsoAction.tag' AS dso_action,
    proposal ->> '$.action.value.amuletRulesAction.tag' AS amulet_rules_action,
    proposal ->> '$.reason.body' AS reason_body,
    proposal ->> '$.reason.url' AS reason_url,
    len(votes)::INT AS total_votes_cast,
    len(abstaining_svs)::INT AS abstaining_count,
    len(offboarded_voters)::INT AS offboarded_count,
    len(accepted_svs)::INT AS accept_votes,
    len(rejected_svs)::INT AS reject_votes,
    contract_id,
    md5(event_id) AS fact_vote_result_id
FROM closing LEFT JOIN voters USING (event_id)
