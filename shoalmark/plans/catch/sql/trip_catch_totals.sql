-- Each trip's catch of the species beside its rockfish and total catch.
-- uses: coded_catch
SELECT database_name, trip_id, min(vessel_id) AS vessel_id, min(best_date) AS first_date, max(best_date) AS last_date,
       sum(kg) FILTER (species_code = '396') AS species_kg,
       coalesce(sum(kg) FILTER (taxon = 'rockfish'), 0) AS rockfish_kg,
       coalesce(sum(kg) FILTER (is_fish), 0) AS fish_kg
FROM coded_catch LEFT JOIN species_codes USING (species_code)
GROUP BY database_name, trip_id
HAVING species_kg > 0
