-- The events and species with several rows: what is kept and what is removed.
-- uses: coded_catch
WITH numbered AS (
    SELECT database_name, trip_id, event_id, coalesce(species_code, 'NA') AS species_code, kg, loaded_at,
           row_number() OVER (PARTITION BY database_name, trip_id, event_id, coalesce(species_code, 'NA')
                              ORDER BY loaded_at, kg DESC) AS place
    FROM coded_catch
)
SELECT database_name, trip_id, event_id, species_code, count(*) - 1 AS n_removed,
       sum(kg) FILTER (place > 1) AS removed_kg,
       max(kg) FILTER (place = 1) AS kept_kg, max(loaded_at) FILTER (place = 1) AS kept_loaded_at
FROM numbered
GROUP BY ALL
HAVING count(*) > 1
