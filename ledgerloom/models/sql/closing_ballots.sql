WITH closing AS (
    SELECT *
    FROM parsed_events
    WHERE choice = 'DsoRules_CloseVoteRequest'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
), ballot AS (
    SELECT event_id, pair, place
    FROM closing,
        unnest(json_extract(result, '$.request.votes[*]')) WITH ORDINALITY AS listed(pair, place)
)
SELECT event_id, effective_at,
    argument ->> 'requestCid' AS request_cid,
    result ->> '$.outcome.tag' AS outcome,
    (place - 1)::INT AS ballot_index,
    json_normalize(pair)::JSON ->> '$[0]' AS sv_name,
    pair ->> '$[1].sv' AS sv,
    MAP {'true': true, 'false': false}[pair ->> '$[1].accept'] AS accept,
    TRY_CAST(pair ->> '$[1].optCastAt' AS TIMESTAMP) AS opt_cast_at,
    nullif((pair -> '$[1].reason')::VARCHAR, 'null') AS reason
FROM closing LEFT JOIN ballot USING (event_id)
