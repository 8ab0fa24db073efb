-- Yearly tonnes and shares of seven fish groups in the research tows that caught the species.
-- uses: trawl_sets, fish_groups
WITH used AS (
    SELECT survey_year AS year, fish_group, coalesce(entry.weight_kg, 0) AS kg
    FROM (SELECT set_id, survey_year, unnest(catches) AS entry FROM trawl_sets)
    JOIN fish_groups ON species_code = entry.species_code
    QUALIFY sum(entry.weight_kg) FILTER (species_code = '396') OVER (PARTITION BY set_id) > 0
), padded AS (
    SELECT * FROM used
    UNION ALL
    SELECT DISTINCT year, unnest(['target', 'turbot', 'hake', 'rockfish', 'flatfish', 'shark', 'other']), 0 FROM used
)
SELECT year, fish_group, sum(kg) / 1000 AS tonnes, sum(kg) / nullif(sum(sum(kg)) OVER (PARTITION BY year), 0) AS share
FROM padded
GROUP BY year, fish_group
