-- Every catch entry and every hooked animal of the survey sets, in kilograms.
WITH entries AS (
    SELECT set_id, unnest(catches, recursive := true), false AS hooked FROM survey_sets
    UNION ALL SELECT set_id, unnest(hooks).species_code, NULL, 1, true FROM survey_sets
)
SELECT set_id, species_code, hooked,
       coalesce(weight_kg,
                pieces * avg(weight_kg / pieces) FILTER (weight_kg > 0 AND pieces > 1) OVER (PARTITION BY species_code),
                0) AS kg
FROM entries
WHERE species_code IS NOT NULL
