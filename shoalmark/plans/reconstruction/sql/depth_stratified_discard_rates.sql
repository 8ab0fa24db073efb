-- Observed discard rates against three bases, as means over years and depth zones weighted by events.
-- uses: coastal_logs, area_fisheries
WITH judged AS (
    SELECT *, 10 * count(*) FILTER (depth_m > 0) OVER fishery > count(*) OVER fishery AS stratified
    FROM coastal_logs JOIN area_fisheries USING (major, fid)
    WHERE observed AND (fid = 1 AND year BETWEEN 1997 AND 2006 OR year BETWEEN 2000 AND 2004)
    WINDOW fishery AS (PARTITION BY fid)
), zoned AS (
    SELECT *, CASE WHEN stratified THEN ceil(depth_m / 100) ELSE 0 END AS depth_zone
    FROM (SELECT *, unnest(['landed', 'target', 'orf']) AS base, unnest([landed, target, orf]) AS kg FROM judged)
    WHERE depth_m > 0 OR NOT stratified
    QUALIFY count(*) FILTER (kg > 0) OVER (PARTITION BY base, fid, depth_zone)
            >= CASE fid WHEN 3 THEN 3 WHEN 4 THEN 4 ELSE 10 END
), cells AS (
    SELECT base, major, fid, base = CASE WHEN fid IN (1, 5) THEN 'landed' ELSE 'target' END AS own, count(*) AS n,
           CASE WHEN sum(kg) <> 0 THEN sum(discard) / sum(kg) WHEN sum(discard) > 0 THEN 1 ELSE 0 END AS rate
    FROM zoned
    GROUP BY base, major, fid, year, depth_zone
)
SELECT major, fid, coalesce(sum(n) FILTER (own), 0)::BIGINT AS n_events,
       coalesce(sum(n * rate) FILTER (base = 'landed') / sum(n) FILTER (base = 'landed'), 0) AS delta_landed,
       coalesce(sum(n * rate) FILTER (base = 'target') / sum(n) FILTER (base = 'target'), 0) AS delta_target,
       coalesce(sum(n * rate) FILTER (base = 'orf') / sum(n) FILTER (base = 'orf'), 0) AS delta_orf,
       coalesce(sum(n * rate) FILTER (own) / sum(n) FILTER (own), 0) AS delta
FROM area_fisheries LEFT JOIN cells USING (major, fid)
GROUP BY major, fid
