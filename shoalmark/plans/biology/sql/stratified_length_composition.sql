-- Weighted survey length distributions and mean lengths.
-- uses: weighted_survey_fish
SELECT species_code, series_code, survey_year, sex, length_bin, count(*) AS n, sum(weight) AS proportion,
       sum(sum(weight) * length_bin) OVER (PARTITION BY species_code, series_code, survey_year, sex) AS mean_length_cm
FROM weighted_survey_fish
GROUP BY species_code, series_code, survey_year, sex, length_bin
