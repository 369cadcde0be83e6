-- Trails are followed payment by payment, each payment with the fewest hops that reach it.
WITH RECURSIVE trail(payment, party, arrival, hops) USING KEY (payment) AS (
    SELECT fact_transfer_id, receiver, effective_at, 1
    FROM payments
    WHERE sender IN (SELECT address FROM exchange_addresses)
    UNION ALL
    SELECT DISTINCT fact_transfer_id, receiver, effective_at, hops + 1
    FROM trail JOIN payments ON sender = party AND effective_at >= arrival
    WHERE fact_transfer_id NOT IN (SELECT payment FROM recurring.trail)
)
SELECT party, min(hops) AS min_hops, min(arrival) AS earliest_at
FROM trail
WHERE party NOT IN (SELECT address FROM exchange_addresses)
GROUP BY party
