-- The samples of survey sets in strata with an area, and their density where it is known.
SELECT sample_id, species_code, trip_type, sample_type, sets.series_code, survey_year, sets.stratum_id, area_km2,
       CASE WHEN catch_kg > 0 AND distance_km > 0
           AND door_m > 0 THEN catch_kg / (distance_km * door_m / 1000) END AS density
FROM bio_samples
JOIN survey_sets AS sets USING (set_id)
JOIN survey_strata AS strata ON strata.stratum_id = sets.stratum_id
WHERE area_km2 > 0
