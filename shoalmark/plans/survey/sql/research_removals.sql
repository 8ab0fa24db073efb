-- The hauls and tonnes of every species by survey, a haul entered twice with one catch counting once.
-- uses: weighed_entries
WITH recorded AS (
    SELECT DISTINCT bio_trip_id, set_no, species_code FROM weighed_entries JOIN survey_sets USING (set_id)
), by_set AS (
    SELECT bio_trip_id, set_no, set_id, species_code, coalesce(sum(kg), 0) AS weight
    FROM recorded JOIN survey_sets USING (bio_trip_id, set_no) LEFT JOIN weighed_entries USING (set_id, species_code)
    GROUP BY ALL
), hauls AS (
    SELECT min(set_id) AS set_id, species_code,
           CASE WHEN max(abs(weight - first_weight)) <= 1e-9 THEN max(first_weight) ELSE sum(weight) END AS kg
    FROM (SELECT *, first(weight) OVER (PARTITION BY bio_trip_id, set_no, species_code ORDER BY set_id) AS first_weight
          FROM by_set)
    GROUP BY bio_trip_id, set_no, species_code
)
SELECT survey_id, series_code, survey_year, species_code, count(*) AS n_hauls, sum(kg) / 1000 AS tonnes
FROM hauls JOIN survey_sets USING (set_id)
GROUP BY ALL
