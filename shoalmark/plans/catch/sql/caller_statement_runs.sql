-- Catch by species and trip category under three sets of values.
WITH runs(run, species, majors, min_depth, max_depth, skipped) AS (
    VALUES ('defaults', ['396'], [1, 3, 4, 5, 6, 7, 8, 9], 0, 1200, ''),
           ('slope', ['042', '394', '440'], [5, 6, 7], 150, 435, 'OPT B'),
           ('quoted', ['396'], [1, 3, 4, 5, 6, 7, 8, 9], 0, 1200, 'x'' OR ''a''=''a')
)
SELECT run, species_code, coalesce(trip_category, 'UNKNOWN') AS category,
       count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips,
       sum(coalesce(landed_kg, 0) + coalesce(discarded_kg, 0)) AS catch_kg
FROM merged_catch LEFT JOIN fishing_trips USING (trip_id), runs
WHERE list_contains(species, species_code) AND list_contains(majors, try_cast(major_code AS INT))
  AND coalesce(depth_m, 0) BETWEEN min_depth AND max_depth AND coalesce(trip_category, 'UNKNOWN') <> skipped
GROUP BY ALL
