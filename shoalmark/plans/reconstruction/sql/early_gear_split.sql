-- The gearless landings of 1918 to 1950, divided among the fisheries.
-- uses: history_source_merge, reference_catch_ratios
WITH recorded AS (
    SELECT major, sum(orf) FILTER (fishery = 'trawl') / nullif(sum(orf), 0) AS trawl,
           sum(orf) FILTER (fishery = 'trap') / nullif(sum(orf), 0) AS trap,
           sum(orf) FILTER (fishery = 'h&l') / nullif(sum(orf), 0) AS line
    FROM history_source_merge
    WHERE nation = 'CA' AND year IN (1951, 1952) AND fishery IN ('trawl', 'trap', 'h&l')
    GROUP BY major
), shares AS (
    SELECT year, major, fid, gamma,
           CASE WHEN year <= 1938 THEN CASE fid WHEN 1 THEN 0.1 WHEN 3 THEN 0 ELSE 0.9 * beta END
                WHEN fid = 1 THEN coalesce(nullif(trawl, 0), 0.1)
                ELSE coalesce(CASE fid WHEN 3 THEN trap ELSE line * beta END, 0) * CASE
                    WHEN trawl <> 0 THEN 1 ELSE 0.9 END
           END AS share
    FROM (SELECT unnest(range(1918, 1951))::INT AS year, * FROM reference_catch_ratios) LEFT JOIN recorded USING (major)
)
SELECT year, major, fid, share, share * coalesce(trf, 0) AS rockfish_tonnes, share * coalesce(trf, 0) * gamma AS tonnes
FROM shares
LEFT JOIN (SELECT * FROM history_source_merge WHERE nation = 'CA' AND fishery = 'combined') USING (year, major)
