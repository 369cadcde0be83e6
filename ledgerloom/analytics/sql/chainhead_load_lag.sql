WITH announced AS (
    SELECT round_number, count(*) AS polls, min(polled_at) AS first_polled_at
    FROM feed_status
    WHERE round_number IS NOT NULL
    GROUP BY ALL
), loaded AS (
    SELECT TRY_CAST(created ->> '$.round.number' AS BIGINT) AS round_number,
        min(modified_timestamp) AS loaded_at
    FROM parsed_events
    WHERE event_type = 'created_event' AND ends_with(template_id, 'SummarizingMiningRound')
    GROUP BY ALL
)
SELECT *, floor(date_diff('microsecond', first_polled_at, loaded_at) / 1e6)::BIGINT AS lag_seconds
FROM announced LEFT JOIN loaded USING (round_number)
