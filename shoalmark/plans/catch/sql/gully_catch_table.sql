-- The species' tonnes by fishing year, with the gullies as columns.
-- uses: coded_catch
SELECT coalesce(year(best_date - INTERVAL 3 MONTH), 9999)::INT AS fishing_year,
       sum(kg) FILTER (gully = 'GS') / 1000 AS gully_gs, sum(kg) FILTER (gully = 'MI') / 1000 AS gully_mi,
       sum(kg) FILTER (gully = 'MR') / 1000 AS gully_mr, sum(kg) FILTER (gully IS NULL) / 1000 AS elsewhere
FROM (SELECT *, CASE WHEN major = 5 OR minor = 8 AND locality IN (0, 1, 2, 7, 8, 9, 10, 13) THEN 'GS'
                     WHEN minor = 8 AND locality IN (3, 4, 5) THEN 'MI'
                     WHEN major IN (7, 8) OR minor = 8 AND locality IN (6, 11, 12, 14, 15) THEN 'MR' END AS gully
      FROM coded_catch)
WHERE species_code = '396'
GROUP BY ALL
