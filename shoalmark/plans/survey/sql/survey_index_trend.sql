-- The log-linear trend of each biomass series.
-- uses: survey_biomass_index
SELECT *, pow(2, slope) - 1 AS annual_change, pow(2, slope * (last_year - first_year)) - 1 AS total_change
FROM (
    SELECT series_code, count(*)::INT AS n_years, min(survey_year) AS first_year, max(survey_year) AS last_year,
           arg_max(biomass_t, survey_year) AS latest_t, regr_slope(log2(biomass_t), survey_year) AS slope
    FROM survey_biomass_index
    WHERE biomass_t > 0
    GROUP BY series_code
    HAVING count(*) >= 2
)
