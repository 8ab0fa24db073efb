-- Gamma as the share of events with the species times its mean share in them.
-- uses: coastal_logs, area_fisheries
SELECT major, fid, count(*) AS n, 1 - count(part) / count(*) AS p, avg(part) AS mu,
       CASE WHEN count(part) = 1 THEN 1 / sqrt(count(*)) ELSE stddev_samp(part) / nullif(avg(part), 0) END AS rho,
       coalesce(sum(part), 0) / count(*) AS gamma
FROM (SELECT *, nullif(landed / trf, 0) AS part FROM coastal_logs JOIN area_fisheries USING (major, fid))
WHERE year BETWEEN 1997 AND 2005 AND trf > 0
GROUP BY major, fid
