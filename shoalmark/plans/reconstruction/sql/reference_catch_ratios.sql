-- Alpha, beta and gamma from the logs of 1997 to 2005.
-- uses: coastal_logs, area_fisheries
WITH years AS (
    SELECT major, fid, sum(landed) AS landed,
           CASE WHEN sum(landed) = 0 THEN 0 WHEN sum(trf) = 0 THEN 1 ELSE least(sum(landed) / sum(trf), 1) END AS ratio
    FROM coastal_logs
    WHERE year BETWEEN 1997 AND 2005
    GROUP BY major, fid, year
), cells AS (
    SELECT major, fid, coalesce(sum(landed), 0) AS landed, coalesce(avg(ratio) FILTER (ratio > 0), 0) AS gamma,
           coalesce(exp(avg(CASE WHEN ratio > 0 THEN ln(ratio) END)), 0) AS gamma_geometric
    FROM area_fisheries LEFT JOIN years USING (major, fid)
    GROUP BY major, fid
)
SELECT major, fid, coalesce(landed / nullif(sum(landed) OVER (PARTITION BY fid), 0), 0) AS alpha,
       CASE WHEN fid IN (1, 3) THEN 1
            ELSE coalesce(landed / nullif(sum(landed) OVER (PARTITION BY major, fid IN (1, 3)), 0), 0) END AS beta,
       gamma, gamma_geometric
FROM cells
