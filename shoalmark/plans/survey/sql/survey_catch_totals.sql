-- The species' tonnes, and the hauls that caught it, for every series and year.
WITH entries AS (
    SELECT *, coalesce(list_sum([entry.weight_kg FOR entry IN catches IF entry.species_code = '396']), 0) AS weight
    FROM survey_sets
), hauls AS (
    SELECT arg_min(series_code, set_id) AS series_code, arg_min(survey_year, set_id) AS survey_year,
           CASE WHEN max(weight) - min(weight) > 1e-9 THEN sum(weight) ELSE max(weight) END AS kg
    FROM entries
    GROUP BY bio_trip_id, set_no
)
SELECT series_code, survey_year, count(kg) AS n_sets, coalesce(sum(kg), 0) / 1000 AS tonnes
FROM (SELECT * FROM (SELECT DISTINCT series_code FROM hauls), (SELECT DISTINCT survey_year FROM hauls))
LEFT JOIN (SELECT * FROM hauls WHERE kg > 0) USING (series_code, survey_year)
GROUP BY ALL
