SELECT price_hour, NULL::VARCHAR AS token_address, symbol, asset_name, decimals, price, blockchain,
    true AS is_native, is_deprecated, is_imputed, true AS token_is_verified,
    md5('_dbt_utils_surrogate_key_null_-' || strftime(price_hour, '%Y-%m-%d %H:%M:%S.%g'))
        AS ez_prices_hourly_id
FROM native_prices
WHERE blockchain = 'quorvane'
QUALIFY row_number() OVER (
    PARTITION BY price_hour ORDER BY modified_timestamp DESC, price_id DESC
) = 1
