WITH RECURSIVE link AS (
    SELECT child.event_id, parent.event_id AS parent_event_id
    FROM latest_events AS child
    JOIN latest_events AS parent
        ON parent.update_id = child.update_id
        AND parent.event_index < child.event_index
        AND list_contains(parent.child_event_ids, child.event_id)
    QUALIFY row_number() OVER (
        PARTITION BY child.event_id ORDER BY parent.event_index DESC, parent.event_id DESC
    ) = 1
), ancestry(event_id, ancestor, steps) AS (
    SELECT event_id, event_id, 0 FROM latest_events
    UNION ALL
    SELECT ancestry.event_id, parent_event_id, steps + 1
    FROM ancestry JOIN link ON link.event_id = ancestor
), above AS (
    SELECT event_id, arg_max(ancestor, steps) AS top_event_id, max(steps) AS depth
    FROM ancestry GROUP BY ALL
), below AS (
    SELECT ancestor AS event_id, count(*) - 1 AS descendants FROM ancestry GROUP BY ancestor
)
SELECT above.event_id, parent_event_id, top_event_id, top.choice AS top_choice, depth, descendants
FROM above
JOIN below USING (event_id)
LEFT JOIN link USING (event_id)
JOIN latest_events AS top ON top.event_id = top_event_id
