-- The mean weight of one fish over the records with a weight and a count above 1.
SELECT species_code, count(*) AS n_records, sum(pieces)::BIGINT AS n_pieces, avg(kg / pieces) AS piece_kg
FROM (SELECT species_code, landed_kg AS kg, landed_pcs AS pieces FROM merged_catch
      UNION ALL SELECT species_code, discarded_kg, discarded_pcs FROM merged_catch)
WHERE species_code IS NOT NULL AND kg > 0 AND pieces > 1
GROUP BY species_code
