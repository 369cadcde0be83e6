SELECT * FROM registered_pages WHERE loaded_at >= TIMESTAMP '2025-11-22' - INTERVAL 3 DAY
