-- Logs and slips merged by each fishery's rule, with the rockfish totals reconciled.
-- uses: unknown_code_allocation
WITH sources AS (
    SELECT year, major, fid, category, coalesce(sum(tonnes) FILTER (source = 'logs'), 0) AS logs,
           coalesce(sum(tonnes) FILTER (source = 'slips'), 0) AS slips
    FROM unknown_code_allocation
    GROUP BY ALL
), wide AS (
    SELECT year, major, fid,
           coalesce(sum(tonnes) FILTER (category = 'landed'), 0) AS landed,
           coalesce(sum(tonnes) FILTER (category = 'discard'), 0) AS discard,
           coalesce(sum(tonnes) FILTER (category = 'orf'), 0) AS orf,
           coalesce(sum(tonnes) FILTER (category = 'target'), 0) AS target,
           greatest(coalesce(sum(tonnes) FILTER (category = 'trf'), 0),
                    coalesce(sum(tonnes) FILTER (category IN ('landed', 'orf')), 0)) AS trf
    FROM (SELECT *, CASE fid WHEN 1 THEN logs WHEN 5 THEN greatest(logs, slips) ELSE logs + slips END AS tonnes
        FROM sources)
    GROUP BY ALL
)
SELECT *, CASE WHEN abs(trf - orf) < 1e-9 THEN 0 ELSE trf - orf END AS pop FROM wide
