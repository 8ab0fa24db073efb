-- The mean positive yearly discard rate of the observed events.
-- uses: coastal_logs, area_fisheries
WITH years AS (
    SELECT major, fid, sum(discard) AS dumped, sum(CASE WHEN fid IN (1, 5) THEN landed ELSE target END) AS base
    FROM coastal_logs
    WHERE observed AND (fid = 1 AND year BETWEEN 1997 AND 2006 OR year BETWEEN 2000 AND 2004)
    GROUP BY major, fid, year
    HAVING sum(discard) > 0
)
SELECT major, fid, count(dumped)::INT AS n_years,
       coalesce(avg(CASE WHEN base > 0 THEN dumped / base WHEN base <= 0 THEN 1 END), 0) AS delta
FROM area_fisheries LEFT JOIN years USING (major, fid)
GROUP BY major, fid
