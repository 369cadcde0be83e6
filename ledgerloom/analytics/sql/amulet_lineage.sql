WITH RECURSIVE made AS (
    SELECT event_id AS maker,
        unnest((result ->> '$.createdAmulets[*].value') || [result ->> 'senderChangeAmulet'])
            AS token
    FROM transfer_events
), spent AS (
    SELECT event_id, sender, [
        spend ->> 'value' FOR spend IN json_extract(argument, '$.transfer.inputs[*]')
        IF (spend ->> 'tag') = 'InputAmulet'
    ][1] AS token
    FROM transfer_events
), link AS (
    SELECT event_id, sender, min(maker) AS previous_event_id
    FROM spent LEFT JOIN made ON made.token = spent.token AND maker <> event_id
    GROUP BY ALL
), chain(event_id, origin_event_id, origin_sender, hops) AS (
    SELECT event_id, event_id, sender, 0::BIGINT FROM link WHERE previous_event_id IS NULL
    UNION ALL
    SELECT link.event_id, origin_event_id, origin_sender, hops + 1
    FROM chain JOIN link ON previous_event_id = chain.event_id
)
SELECT event_id, previous_event_id, origin_event_id, origin_sender, hops
FROM link LEFT JOIN chain USING (event_id)
