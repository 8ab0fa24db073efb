-- Each fishery's yearly landings of the species, other rockfish and every fishery's target.
-- uses: coded_catch
SELECT fid, coalesce(year(best_date), 9999)::INT AS year,
       coalesce(sum(landed_kg) FILTER (species_code = '396'), 0) / 1000 AS species_t,
       coalesce(sum(landed_kg) FILTER (species_code <> '396' AND taxon = 'rockfish'), 0) / 1000 AS other_rockfish_t,
       coalesce(sum(landed_kg) FILTER (species_code = '614'), 0) / 1000 AS halibut_t,
       coalesce(sum(landed_kg) FILTER (species_code IN ('454', '455')), 0) / 1000 AS sablefish_t,
       coalesce(sum(landed_kg) FILTER (species_code IN ('042', '044', '467')), 0) / 1000 AS dogfish_lingcod_t,
       coalesce(sum(landed_kg) FILTER (species_code IN ('407', '424', '431', '433', '442')), 0) / 1000
           AS line_rockfish_t
FROM coded_catch LEFT JOIN species_codes USING (species_code)
GROUP BY ALL
