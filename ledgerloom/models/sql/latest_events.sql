-- Each event at its highest migration.
SELECT *
FROM parsed_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
