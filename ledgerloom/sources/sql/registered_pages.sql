-- Each registration whose file lies in the day folder that its name gives.
SELECT registration_id, file_name, partition_key, registered_at AS loaded_at,
    len(transactions)::INT AS update_count
FROM file_registrations JOIN parsed_pages USING (file_name)
WHERE regexp_full_match(split_part(file_name, '/', 2), '[0-9]{8}')
    AND TRY_CAST(split_part(file_name, '/', 2) AS BIGINT) = partition_key
