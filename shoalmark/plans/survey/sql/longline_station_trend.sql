-- The yearly median log catch rate of each species, and its trend.
-- uses: longline_catch_rates
WITH years AS (
    SELECT species_code, survey_year, count(*) AS n_sets, avg((rate = 0)::INT) AS zero_share,
           median(log2(nullif(rate, 0))) AS log_index
    FROM longline_catch_rates
    GROUP BY ALL
), trends AS (
    SELECT species_code, CASE WHEN count(log_index) >= 2 THEN regr_slope(log_index, survey_year) END AS slope,
           max(survey_year) - min(survey_year) AS span
    FROM years
    GROUP BY species_code
)
SELECT years.*, slope, pow(2, slope) - 1 AS annual_change, pow(2, slope * span) - 1 AS total_change
FROM years JOIN trends USING (species_code)
