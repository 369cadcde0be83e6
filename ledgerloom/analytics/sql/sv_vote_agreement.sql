SELECT a.sv AS sv_a, b.sv AS sv_b,
    count(*) AS shared_proposals,
    count(*) FILTER (a.accept = b.accept) AS agreements,
    agreements / shared_proposals AS agreement_rate
FROM standing_votes AS a
JOIN standing_votes AS b ON a.tracking_cid = b.tracking_cid AND a.sv < b.sv
WHERE a.accept IS NOT NULL AND b.accept IS NOT NULL
GROUP BY a.sv, b.sv
