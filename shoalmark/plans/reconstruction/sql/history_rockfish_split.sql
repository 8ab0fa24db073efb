-- Historical totals, with the species estimated in the years that lump it with other rockfish.
WITH cells AS (
    SELECT nation, catch_year AS year, coalesce(major, 0) AS major,
           coalesce(sum(catch_kg) FILTER (species_code = '396'), 0) AS pop_kg,
           coalesce(sum(catch_kg) FILTER (species_code <> '396'), 0) AS orf_kg, coalesce(sum(catch_kg), 0) AS trf_kg
    FROM catch_history
    GROUP BY 1, 2, 3
), years AS (
    SELECT nation, year, sum(pop_kg) / 1000 AS year_pop, sum(orf_kg) / 1000 AS year_orf, sum(trf_kg) / 1000 AS year_trf
    FROM cells
    GROUP BY ALL
), fits AS (
    SELECT nation, regr_intercept(log2(year_orf), log2(year_trf)) AS a, regr_slope(log2(year_orf), log2(year_trf)) AS b
    FROM years
    WHERE year_pop > 0 AND year_orf > 0
    GROUP BY nation
    HAVING count(DISTINCT year_trf) >= 2
), predicted AS (
    SELECT *, trf_kg / 1000 AS trf,
           CASE WHEN b IS NOT NULL AND year_pop = 0 AND trf_kg > 0
                THEN least(trf_kg / 1000, pow(2, a + b * log2(trf_kg / 1000))) END AS estimate
    FROM cells JOIN years USING (nation, year) LEFT JOIN fits USING (nation)
)
SELECT nation, year, major, a, b, coalesce(trf - estimate, pop_kg / 1000) AS pop,
       coalesce(estimate, orf_kg / 1000) AS orf,
       trf, estimate IS NOT NULL AS estimated
FROM predicted
