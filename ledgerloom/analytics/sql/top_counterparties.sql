WITH pair AS (
    SELECT sender, receiver, count(*) AS outputs, sum(amount) AS amount FROM payments GROUP BY ALL
)
SELECT sender,
    (row_number() OVER (PARTITION BY sender ORDER BY amount DESC, receiver))::INT AS receiver_rank,
    receiver, outputs, amount,
    amount::DOUBLE / (sum(amount) OVER (PARTITION BY sender))::DOUBLE AS volume_share,
    label AS receiver_label,
    label_type AS receiver_label_type
FROM pair LEFT JOIN dim_labels ON address = receiver
QUALIFY receiver_rank <= 3
