WITH involved AS (
    SELECT min(effective_at) AS update_time,
        list_distinct(flatten(list(acting_parties))) AS actors,
        flatten(list(signatories)) AS signers,
        list_distinct(signers || flatten(list(observers))) AS stakeholders
    FROM latest_events
    GROUP BY update_id
)
SELECT actor, stakeholder,
    count(*) AS updates,
    count(*) FILTER (list_contains(signers, stakeholder)) AS signed_updates,
    min(update_time) AS first_at,
    max(update_time) AS last_at
FROM involved, unnest(actors) AS acting(actor), unnest(stakeholders) AS affected(stakeholder)
WHERE actor <> stakeholder
GROUP BY ALL
