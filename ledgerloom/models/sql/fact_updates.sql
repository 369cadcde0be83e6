SELECT * EXCLUDE (event_ids, loaded_at), md5(update_id) AS fact_update_id
FROM silver_updates
