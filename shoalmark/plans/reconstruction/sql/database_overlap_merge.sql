-- The largest of each fishery's sources, or the sum of the old and the new system in their changeover year.
-- uses: allocated_sources
WITH reports AS (
    SELECT year, major, fid, category,
           coalesce(sum(tonnes) FILTER (source = 'ARCHIVE'), 0) AS archive,
           coalesce(sum(tonnes) FILTER (source = 'TRAWLLOG'), 0) AS trawl_log,
           coalesce(sum(tonnes) FILTER (source = 'LINELOG'), 0) AS line_log,
           coalesce(sum(tonnes) FILTER (source = 'FLEETOPS'), 0) AS fleet,
           coalesce(sum(tonnes) FILTER (source = 'slips'), 0) AS slips
    FROM allocated_sources
    WHERE source <> 'logs'
    GROUP BY ALL
), merged AS (
    SELECT *, CASE WHEN fid = 1 AND year = 2007 THEN trawl_log + fleet
                   WHEN fid > 1 AND year = 2006 THEN line_log + fleet
                   WHEN fid = 1 THEN greatest(archive, trawl_log, fleet)
                   WHEN fid = 3 THEN greatest(archive, line_log, fleet)
                   WHEN fid = 5 THEN greatest(archive, line_log, fleet, slips)
                   ELSE greatest(line_log, fleet, slips) END AS tonnes
    FROM reports
)
SELECT year, major, fid,
       coalesce(sum(tonnes) FILTER (category = 'landed'), 0) AS landed,
       coalesce(sum(tonnes) FILTER (category = 'discard'), 0) AS discard,
       coalesce(sum(tonnes) FILTER (category = 'orf'), 0) AS orf,
       coalesce(sum(tonnes) FILTER (category = 'target'), 0) AS target,
       greatest(coalesce(sum(tonnes) FILTER (category = 'trf'), 0), landed + orf) AS trf
FROM merged
GROUP BY year, major, fid
