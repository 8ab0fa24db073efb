-- The invertebrates of every survey set, with its position and depth.
-- uses: weighed_entries
SELECT set_id, species_code, series_code, survey_id,
       coalesce(-(lon_deg + lon_min / 60), 0) AS x, coalesce(lat_deg + lat_min / 60, 0) AS y,
       coalesce(list_avg([depth FOR depth IN [start_depth_m, end_depth_m] IF depth > 0]), 0) AS depth_m, catch_kg
FROM (SELECT set_id, species_code, sum(kg) AS catch_kg FROM weighed_entries WHERE NOT hooked GROUP BY ALL)
JOIN survey_sets USING (set_id)
JOIN species_codes USING (species_code)
WHERE taxon = 'invertebrate'
