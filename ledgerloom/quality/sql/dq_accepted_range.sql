SELECT 'ez_token_transfers' AS model, 'amount' AS column_name, ez_token_transfers_id AS row_id,
    effective_at AS row_time, amount AS bad_value
FROM ez_token_transfers
WHERE amount < 0
UNION ALL
SELECT 'ez_prices_hourly', 'price', ez_prices_hourly_id, price_hour, price
FROM ez_prices_hourly
WHERE price < 0
