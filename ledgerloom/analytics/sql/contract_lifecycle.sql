WITH step AS (
    SELECT contract_id, template_id, choice, effective_at,
        event_type = 'created_event' AS creates,
        event_type = 'exercised_event' AS is_exercise,
        is_exercise AND consuming AS archives,
        row_number() OVER (ORDER BY effective_at, update_id, event_index, event_id) AS place
    FROM latest_events
)
SELECT contract_id,
    first(template_id ORDER BY place) AS template_id,
    min(effective_at) FILTER (creates) AS created_at,
    min(effective_at) FILTER (archives) AS archived_at,
    first(choice ORDER BY place) FILTER (archives) AS archiving_choice,
    count(*) FILTER (is_exercise) AS exercises,
    last(choice ORDER BY place) FILTER (is_exercise) AS last_choice,
    floor(date_diff('microsecond', created_at, archived_at) / 1e6)::BIGINT AS lifetime_seconds,
    CASE
        WHEN archived_at IS NOT NULL THEN 'archived'
        WHEN created_at IS NOT NULL THEN 'active'
        ELSE 'preexisting'
    END AS status
FROM step
GROUP BY contract_id
