-- Yearly landings and discards by species, in the events that recorded the species.
WITH shared AS (
    SELECT * FROM merged_catch
    QUALIFY bool_or(species_code = '396') OVER (PARTITION BY database_name, trip_id, event_id)
)
SELECT species_code, coalesce(year(best_date), 9999)::INT AS year,
       count(DISTINCT (database_name, trip_id, event_id)) AS n_events,
       sum(coalesce(nullif(landed_kg, 0), landed_pcs * coalesce(mean_kg, 1), 0)) / 1000 AS landed_t,
       sum(coalesce(nullif(discarded_kg, 0), discarded_pcs * coalesce(mean_kg, 1), 0)) / 1000 AS discarded_t
FROM shared LEFT JOIN species_codes USING (species_code)
GROUP BY ALL
