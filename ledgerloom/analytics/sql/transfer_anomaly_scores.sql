WITH profiles AS (
    SELECT sender, count(*) AS paid, median(ln(amount)) AS centre, mad(ln(amount)) AS spread
    FROM payments
    WHERE effective_at < TIMESTAMP '2025-10-20'
    GROUP BY ROLLUP (sender)
), scored AS (
    SELECT event_id, output_index, payments.sender, amount,
        if(own.sender IS NULL, 'overall', 'sender') AS profile,
        0.6745 * (ln(amount) - coalesce(own.centre, overall.centre))
            / nullif(coalesce(own.spread, overall.spread), 0) AS distance
    FROM payments
    LEFT JOIN profiles AS own ON own.sender = payments.sender AND own.paid >= 8 AND own.spread > 0
    LEFT JOIN profiles AS overall ON overall.sender IS NULL
    WHERE effective_at >= TIMESTAMP '2025-10-20'
)
SELECT * EXCLUDE (distance),
    if(abs(distance) <= 1e-9, 0, distance) AS score,
    (abs(distance) > 3.5) IS TRUE AS is_anomaly
FROM scored
