-- The yearly trawl ratio of the species to rockfish, and its running geometric mean.
-- uses: modern_source_merge
SELECT major, year, ratio, count(*) FILTER (ratio > 0) OVER so_far::INT AS n_positive,
       exp(avg(CASE WHEN ratio > 0 THEN ln(ratio) END) OVER so_far) AS running_mean
FROM (SELECT *, least(landed / trf, 1) AS ratio FROM modern_source_merge)
WHERE fid = 1 AND major BETWEEN 3 AND 9 AND year BETWEEN 1996 AND 2019 AND trf > 0
WINDOW so_far AS (PARTITION BY major ORDER BY year)
