WITH reading AS (
    SELECT poll_id, poll_kind, polled_at,
        if(poll_kind = 'chainhead', TRY_CAST(doc ->> '$.data.round' AS BIGINT), NULL)
            AS round_number,
        if(poll_kind = 'info', TRY_CAST(doc ->> '$.data.sv.migration_id' AS BIGINT), NULL)
            AS migration_id,
        coalesce(round_number, migration_id) IS NOT NULL AS answered
    FROM (SELECT *, TRY_CAST(response AS JSON) AS doc FROM status_polls)
)
SELECT * EXCLUDE (answered),
    answered AND row_number() OVER (
        PARTITION BY poll_kind, answered ORDER BY polled_at DESC, poll_id DESC
    ) = 1 AS is_current
FROM reading
