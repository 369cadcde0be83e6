SELECT file_name, partition_key, max(loaded_at) AS loaded_at, update_count
FROM registered_pages
GROUP BY ALL
