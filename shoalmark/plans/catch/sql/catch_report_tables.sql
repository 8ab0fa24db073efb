-- Dense tables of the species' offshore tonnes by year and each of five factors.
-- uses: coded_catch, seamounts
WITH labelled AS (
    SELECT coalesce(year(best_date), 999)::INT AS year, kg,
           unnest(['database_name', 'fishery_sector', 'gear', 'log_type', 'major_code']) AS factor,
           unnest([database_name, fishery_sector, gear, log_type, major_code]) AS text
    FROM coded_catch ANTI JOIN seamounts USING (major, minor, locality)
    WHERE species_code = '396' AND major_code IN ('03', '04', '05', '06', '07', '08', '09') AND kg > 0
), cells AS (
    SELECT factor, year, coalesce(nullif(text, ''), 'NA') AS level, sum(kg) / 1000 AS tonnes FROM labelled GROUP BY ALL
)
SELECT factor, year, level, coalesce(tonnes, 0) AS tonnes
FROM (SELECT DISTINCT factor, year FROM cells)
JOIN (SELECT DISTINCT factor, level FROM cells) USING (factor)
LEFT JOIN cells USING (factor, year, level)
