SELECT address, blockchain, creator, label_type, label_subtype, project_name AS label,
    address_name, labels_combined_id AS dim_labels_id, inserted_timestamp, modified_timestamp
FROM silver_labels
WHERE address NOT IN (SELECT address FROM silver_labels WHERE is_deleted)
QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY modified_timestamp DESC, labels_combined_id DESC
) = 1
