-- The stratified swept-area estimate of each series and year.
-- uses: survey_tow_prep
WITH areas AS (
    SELECT stratum_id, coalesce(area_km2, avg(area_km2) OVER (PARTITION BY grouping_code)) AS area FROM survey_strata
), strata AS (
    SELECT series_code, survey_year, count(*) AS n, count(*) FILTER (density > 0) AS positives,
           avg(density) * area / 1000 AS biomass, coalesce(var_samp(density), 0) * area * area / count(*) AS variance
    FROM survey_tow_prep JOIN areas USING (stratum_id)
    WHERE area IS NOT NULL
    GROUP BY series_code, survey_year, stratum_id, area
)
SELECT series_code, survey_year, sum(n)::BIGINT AS n_tows, sum(positives)::BIGINT AS n_positive,
       count(*)::INT AS n_strata,
       sum(biomass) AS biomass_t, sqrt(sum(variance)) / 1000 AS se_t,
       coalesce(sqrt(sum(variance)) / 1000 / nullif(sum(biomass), 0), 0) AS cv
FROM strata
GROUP BY ALL
