-- The measured survey fish with weights that sum to 1 per species, survey and sex.
-- uses: sampled_tows
WITH fish AS (
    SELECT sampled_tows.*, sex, ceil(length_mm / 10)::INT AS length_bin
    FROM specimens JOIN sampled_tows USING (sample_id)
    WHERE sex IN (1, 2) AND length_mm > 0 AND density IS NOT NULL
), samples AS (
    SELECT sample_id, sex,
           area_km2 * density / sum(density) OVER (PARTITION BY species_code, series_code, survey_year, sex, stratum_id)
               AS part
    FROM (SELECT DISTINCT * EXCLUDE (length_bin) FROM fish)
)
SELECT species_code, series_code, survey_year, sex, length_bin,
       part / sum(part) OVER (PARTITION BY species_code, series_code, survey_year, sex) AS weight
FROM fish JOIN samples USING (sample_id, sex)
