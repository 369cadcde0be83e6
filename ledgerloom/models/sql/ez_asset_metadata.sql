SELECT asset_id, NULL::VARCHAR AS token_address, symbol, asset_name, decimals, blockchain,
    true AS is_native, is_deprecated, true AS token_is_verified,
    md5(asset_id) AS ez_asset_metadata_id
FROM native_assets
WHERE blockchain = 'quorvane'
QUALIFY row_number() OVER (
    PARTITION BY asset_id ORDER BY modified_timestamp DESC, asset_row_id DESC
) = 1
