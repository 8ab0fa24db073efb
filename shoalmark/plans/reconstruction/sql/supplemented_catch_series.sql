-- The modern series with the species' own historical landings, and coastwide targets spread over the areas.
-- uses: modern_source_merge, area_fisheries
WITH modern AS (
    SELECT year, major, fid, coalesce(landed, 0) AS landed, coalesce(target, 0) AS target,
           count(*) FILTER (target > 0) OVER season AS n_areas, target / sum(target) OVER season AS fraction
    FROM (SELECT unnest(range(1918, max(year) + 1))::INT AS year FROM modern_source_merge) CROSS JOIN area_fisheries
    LEFT JOIN modern_source_merge USING (year, major, fid)
    WINDOW season AS (PARTITION BY year, fid)
), sources AS (
    SELECT catch_year AS year, major, fid, nation, source_name, merge_rule, coalesce(sum(catch_kg), 0) / 1000 AS booked
    FROM species_history
    WHERE species_code = '396'
    GROUP BY ALL
), books AS (
    SELECT year, major, fid, sum(largest) AS largest, sum(added) AS added
    FROM (SELECT year, major, fid, nation, max(booked) FILTER (merge_rule = 'max') AS largest,
                 sum(booked) FILTER (merge_rule = 'add') AS added
          FROM sources GROUP BY ALL)
    GROUP BY ALL
), shares AS (
    SELECT major, fid, geomean(fraction) AS part FROM modern WHERE n_areas = 8 GROUP BY ALL
), reports AS (
    SELECT catch_year AS year, fid, coalesce(sum(tonnes), 0) AS tonnes
    FROM target_history
    WHERE fid IN (2, 3, 4)
    GROUP BY ALL
)
SELECT year, major, fid, coalesce(largest, 0) AS competing, coalesce(added, 0) AS extra,
       extra + greatest(landed, competing) AS landed,
       CASE WHEN n_areas = 0 AND tonnes IS NOT NULL THEN tonnes * coalesce(part, 0) ELSE target END AS target,
       n_areas = 0 AND tonnes IS NOT NULL AS target_filled
FROM modern LEFT JOIN books USING (year, major, fid) LEFT JOIN shares USING (major, fid)
LEFT JOIN reports USING (year, fid)
