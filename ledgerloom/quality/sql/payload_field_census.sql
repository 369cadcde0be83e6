WITH sections AS (
    SELECT coalesce(choice, split_part(template_id, ':', -1), 'unknown') AS kind,
        section,
        doc -> section AS content,
        effective_at,
        count(*) OVER (PARTITION BY kind, section) AS occurrences
    FROM latest_events,
        unnest(['choice_argument', 'exercise_result', 'create_arguments']) AS listed(section)
    WHERE json_type(doc, section) = 'OBJECT'
)
SELECT kind, section, entry.key AS member,
    count(*) FILTER (entry.type <> 'NULL') AS value_count,
    count(*) FILTER (entry.type = 'NULL') AS json_null_count,
    max(occurrences) - count(*) AS missing_count,
    min(effective_at) AS first_seen,
    max(effective_at) AS last_seen
FROM sections, json_each(content) AS entry
GROUP BY ALL
