-- Each longline set's catch rate for every species that its station has caught.
WITH used AS (
    SELECT * FROM survey_sets WHERE gear_code = 5 AND station IS NOT NULL AND effective_skates > 0
), fish AS (
    SELECT set_id, station, hook.species_code, count(*) AS n
    FROM (SELECT set_id, station, unnest(hooks) AS hook FROM used)
    WHERE hook.species_code IS NOT NULL
    GROUP BY ALL
)
SELECT species_code, survey_year, set_id, coalesce(n, 0) / effective_skates AS rate
FROM used
JOIN (SELECT DISTINCT station, species_code FROM fish) USING (station)
LEFT JOIN fish USING (set_id, station, species_code)
