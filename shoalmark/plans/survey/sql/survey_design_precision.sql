-- The CV of each survey's biomass as fished, and under the proportional and the optimal allocation.
-- uses: survey_tow_allocation
SELECT survey_id, sum(biomass) AS biomass_t,
       sum(n)::BIGINT AS n_fished, sqrt(sum(squared / n)) / nullif(sum(biomass), 0) AS cv_fished,
       sum(shared)::BIGINT AS n_proportional, sqrt(sum(squared / shared)) / nullif(sum(biomass), 0) AS cv_proportional,
       sum(best)::BIGINT AS n_optimal, sqrt(sum(squared / best)) / nullif(sum(biomass), 0) AS cv_optimal
FROM (
    SELECT survey_id, n, n_proportional AS shared, n_optimal AS best, biomass_t AS biomass,
           pow(area_km2 * sigma, 2) AS squared
    FROM survey_tow_allocation
    JOIN survey_strata USING (stratum_id, survey_id)
    JOIN stratum_density_moments USING (stratum_id)
    WHERE species_code = '396'
)
GROUP BY survey_id
