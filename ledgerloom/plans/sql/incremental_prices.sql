-- Every version is read by exactly one run: the first at or after it became known.
WITH version AS (
    SELECT *,
        CASE
            WHEN modified_timestamp <= TIMESTAMP '2025-10-10' THEN TIMESTAMP '2025-10-10'
            WHEN modified_timestamp <= TIMESTAMP '2025-11-01' THEN TIMESTAMP '2025-11-01'
            ELSE TIMESTAMP '2025-11-22'
        END AS run_time
    FROM native_prices
    WHERE blockchain = 'quorvane' AND modified_timestamp > TIMESTAMP '1970-01-01'
)
SELECT price_hour, price, symbol, is_imputed,
    min(run_time) OVER (PARTITION BY price_hour) AS inserted_timestamp,
    run_time AS modified_timestamp
FROM version
QUALIFY row_number() OVER (
    PARTITION BY price_hour ORDER BY version.modified_timestamp DESC, price_id DESC
) = 1
