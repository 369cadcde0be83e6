SELECT event_id, output_index, effective_at, amount, price_hour, price,
    date_diff('microsecond', price_hour, effective_at) // 60000000 AS price_age_minutes,
    round(amount * price, 2)::DECIMAL(38, 2) AS amount_usd
FROM fact_transfers
ASOF LEFT JOIN (SELECT * FROM ez_prices_hourly WHERE price > 0) ON effective_at >= price_hour
