SELECT event_id, (place - 1)::INT AS output_index, member,
    json_normalize(output)::JSON ->> member AS raw_value
FROM transfer_events,
    unnest(outputs) WITH ORDINALITY AS listed(output, place),
    unnest(['amount', 'receiverFeeRatio']) AS checked(member)
WHERE NOT regexp_full_match(raw_value, '[+-]?(0*[0-9]{1,28}(\.[0-9]*)?|\.[0-9]+)')
UNION ALL
SELECT event_id, NULL, 'event_json', NULL FROM transfer_events WHERE doc IS NULL
