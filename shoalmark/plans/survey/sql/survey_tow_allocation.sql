-- One hundred tows shared among each survey's strata, proportionally and for least variance.
-- uses: stratum_density_moments
WITH strata AS (
    SELECT *, coalesce(sqrt((1 - p) * (rho * rho + p) * mu * mu), 0) AS sigma
    FROM stratum_density_moments JOIN survey_strata USING (stratum_id)
    WHERE species_code = '396' AND n > 0 AND area_km2 > 0
), shared AS (
    SELECT *, greatest(round_even(100 * n / sum(n) OVER survey, 0), 1)::INT AS n_proportional,
           greatest(round_even(100 * area_km2 * sigma / nullif(sum(area_km2 * sigma) OVER survey, 0), 0), 1)::INT
               AS n_optimal
    FROM strata
    WINDOW survey AS (PARTITION BY survey_id)
)
SELECT stratum_id, survey_id, sigma, n_proportional, n_optimal,
       area_km2 * sigma / sqrt(n_optimal) / nullif(biomass_t, 0) AS cv_optimal
FROM shared
