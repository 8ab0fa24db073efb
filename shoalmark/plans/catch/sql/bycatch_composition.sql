-- Yearly tonnes and shares of seven fish groups in the bottom tows that caught the species.
-- uses: coded_catch, fish_groups
WITH used AS (
    SELECT coalesce(year(best_date), 9999)::INT AS year, fish_group, kg
    FROM coded_catch JOIN fish_groups USING (species_code)
    WHERE sector_name = 'GROUNDFISH TRAWL' AND gear_name = 'BOTTOM TRAWL'
      AND major_code IN ('05', '06', '07') AND depth_m BETWEEN 70 AND 441
    QUALIFY sum(kg) FILTER (species_code = '396') OVER (PARTITION BY database_name, trip_id, event_id) > 0
), padded AS (
    SELECT * FROM used
    UNION ALL
    SELECT DISTINCT year, unnest(['target', 'turbot', 'hake', 'rockfish', 'flatfish', 'shark', 'other']), 0 FROM used
)
SELECT year, fish_group, sum(kg) / 1000 AS tonnes, sum(kg) / nullif(sum(sum(kg)) OVER (PARTITION BY year), 0) AS share
FROM padded
GROUP BY year, fish_group
