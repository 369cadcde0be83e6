-- The distinct event rows with their payload as `doc` and its top-level members typed.
SELECT *,
    doc ->> 'event_type' AS event_type,
    doc ->> 'template_id' AS template_id,
    doc ->> 'package_name' AS package_name,
    doc ->> 'interface_id' AS interface_id,
    MAP {'true': true, 'false': false}[doc ->> 'consuming'] AS consuming,
    TRY_CAST(doc ->> 'created_at' AS TIMESTAMP) AS created_at,
    TRY_CAST(doc -> 'acting_parties' AS VARCHAR[]) AS acting_parties,
    TRY_CAST(doc -> 'signatories' AS VARCHAR[]) AS signatories,
    TRY_CAST(doc -> 'observers' AS VARCHAR[]) AS observers,
    TRY_CAST(doc -> 'child_event_ids' AS VARCHAR[]) AS child_event_ids,
    doc -> 'choice_argument' AS argument,
    doc -> 'exercise_result' AS result,
    doc -> 'create_arguments' AS created
FROM (SELECT DISTINCT *, TRY_CAST(event_json AS JSON) AS doc FROM ledger_events)
