-- The outputs that move a positive amount between two different parties.
SELECT * FROM fact_transfers WHERE amount > 0 AND sender <> receiver
