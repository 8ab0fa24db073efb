-- The zero share, mean and spread of density, and the biomass, of every stratum and rockfish species.
-- uses: survey_catch_matrix
SELECT stratum_id, species_code, count(value) AS n, avg((value = 0)::INT) AS p, avg(nullif(value, 0)) AS mu,
       CASE WHEN count(nullif(value, 0)) = 1 THEN 1 / sqrt(count(value))
            ELSE stddev_samp(nullif(value, 0)) / nullif(avg(nullif(value, 0)), 0) END AS rho,
       avg(value) * area_km2 AS biomass_t, CASE WHEN count(value) = 1 THEN 0 ELSE var_samp(value) END AS variance
FROM (SELECT * FROM survey_strata, species_codes WHERE taxon = 'rockfish')
LEFT JOIN (SELECT *, density / 1000 AS value FROM survey_catch_matrix) USING (stratum_id, species_code)
GROUP BY stratum_id, species_code, area_km2
