-- Survey proportions at age, weighted by tow density and stratum area.
-- uses: trusted_ages, sampled_tows
WITH weighted AS (
    SELECT species_code, series_code, survey_year, sex, least(age, 60) AS age,
           area_km2 * coalesce(density, 1)
           / avg(coalesce(density, 1)) OVER (PARTITION BY species_code, series_code, survey_year, stratum_id) AS weight
    FROM trusted_ages JOIN sampled_tows USING (sample_id, species_code)
    WHERE methods = 'wide' AND trip_type IN (2, 3) AND sample_type IN (0, 1, 2, 5, 6, 7, 8, 17)
)
SELECT species_code, series_code, survey_year, sex, age, count(*) AS n,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY species_code, series_code, survey_year) AS proportion
FROM weighted
GROUP BY species_code, series_code, survey_year, sex, age
