-- Gamma as a mean over years and depth zones, weighted by events.
-- uses: coastal_logs, area_fisheries
WITH judged AS (
    SELECT *, 10 * count(*) FILTER (depth_m > 0) OVER (PARTITION BY fid) > count(*) OVER (PARTITION BY fid)
        AS stratified
    FROM coastal_logs JOIN area_fisheries USING (major, fid)
    WHERE year BETWEEN 1997 AND 2005
), zoned AS (
    SELECT *, CASE WHEN stratified THEN ceil(depth_m / 100) ELSE 0 END AS depth_zone
    FROM judged
    WHERE depth_m > 0 OR NOT stratified
    QUALIFY count(*) FILTER (trf > 0) OVER (PARTITION BY fid, depth_zone) >= CASE fid WHEN 3 THEN 3
        WHEN 4 THEN 4 ELSE 10 END
), cells AS (
    SELECT major, fid, count(*) AS n,
           CASE WHEN sum(trf) <> 0 THEN sum(landed) / sum(trf) WHEN sum(landed) > 0 THEN 1 ELSE 0 END AS ratio
    FROM zoned
    GROUP BY major, fid, year, depth_zone
)
SELECT major, fid, coalesce(sum(n), 0)::BIGINT AS n_events, coalesce(sum(n * ratio) / sum(n), 0) AS gamma
FROM area_fisheries LEFT JOIN cells USING (major, fid)
GROUP BY major, fid
