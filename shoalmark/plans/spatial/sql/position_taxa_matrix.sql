-- Kilograms by position and taxon, with triangle-plot coordinates.
-- uses: coded_catch
WITH positions AS (
    SELECT longitude, latitude, coalesce(avg(nullif(depth_m, 0)), 0) AS depth_m,
           coalesce(sum(kg) FILTER (taxon = 'rockfish'), 0) AS rockfish,
           coalesce(sum(kg) FILTER (taxon = 'flatfish'), 0) AS flatfish,
           coalesce(sum(kg) FILTER (taxon = 'roundfish'), 0) AS roundfish,
           coalesce(sum(kg) FILTER (taxon = 'shark'), 0) AS shark,
           coalesce(sum(kg) FILTER (taxon = 'invertebrate'), 0) AS invertebrate,
           coalesce(sum(kg) FILTER (coalesce(taxon, '') NOT IN ('rockfish', 'flatfish', 'roundfish', 'shark',
               'invertebrate')), 0) AS other,
           sum(kg) AS kg
    FROM coded_catch LEFT JOIN species_codes USING (species_code)
    WHERE longitude < 0 AND latitude > 0 AND kg > 0
    GROUP BY longitude, latitude
)
SELECT * EXCLUDE (kg), flatfish / kg + (kg - rockfish - flatfish) / kg / 2 AS ternary_x,
       (kg - rockfish - flatfish) / kg * sqrt(3) / 2 AS ternary_y
FROM positions
