WITH RECURSIVE contact AS (
    SELECT * FROM (
        SELECT sender AS party, receiver AS other FROM payments
        UNION
        SELECT receiver, sender FROM payments
    )
    WHERE party NOT IN (SELECT address FROM exchange_addresses)
), reach(party, smaller) AS (
    SELECT party, party FROM contact
    UNION
    SELECT contact.party, smaller
    FROM reach JOIN contact ON other = reach.party AND smaller < contact.party
)
SELECT party, min(smaller) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach
GROUP BY party
