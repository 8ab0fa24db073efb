-- Yearly landed and discarded tonnes of six overlapping species groups.
WITH members AS (
    SELECT species_group, species_code,
           avg(coalesce(greatest(mean_kg, sampled_kg), 1)) OVER (PARTITION BY species_group) AS default_kg
    FROM (SELECT 'fish' AS species_group, * FROM species_codes WHERE is_fish
          UNION ALL SELECT taxon, * FROM species_codes WHERE taxon IN ('rockfish', 'shark', 'invertebrate')
          UNION ALL SELECT 'other_rockfish', * FROM species_codes WHERE taxon = 'rockfish' AND species_code <> '396'
          UNION ALL SELECT 'other_flatfish', * FROM species_codes WHERE taxon = 'flatfish' AND species_code <> '602')
)
SELECT species_group, coalesce(year(best_date), 9999)::INT AS year, count(*) AS n_rows,
       count(DISTINCT species_code) AS n_species, default_kg,
       sum(coalesce(nullif(landed_kg, 0), landed_pcs * default_kg, 0)) / 1000 AS landed_t,
       sum(coalesce(nullif(discarded_kg, 0), discarded_pcs * default_kg, 0)) / 1000 AS discarded_t
FROM merged_catch JOIN members USING (species_code)
WHERE coalesce(depth_m, 0) BETWEEN 0 AND 1200 AND major_code IN ('01', '03', '04', '05', '06', '07', '08', '09')
GROUP BY ALL
