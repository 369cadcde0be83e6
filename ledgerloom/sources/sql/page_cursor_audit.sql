WITH maxima AS (
    SELECT file_name,
        max(migration_id) AS max_migration_id,
        strftime(max(record_time), '%Y-%m-%dT%H:%M:%S.%fZ') AS max_time_string
    FROM page_elements
    GROUP BY file_name
), page AS (
    SELECT * FROM parsed_pages LEFT JOIN maxima USING (file_name)
)
SELECT file_name, invocation_id, page_no, len(transactions)::INT AS update_count,
    max_migration_id, max_time_string,
    CASE WHEN page_no <> 1 THEN EXISTS (
        SELECT 1
        FROM page AS earlier
        WHERE earlier.invocation_id = page.invocation_id
            AND earlier.page_no = page.page_no - 1
            AND earlier.max_migration_id = page.after_migration_id
            AND earlier.max_time_string = page.after_record_time
    ) END AS follows_previous
FROM page
