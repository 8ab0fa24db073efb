-- The oldest fish of each species under each ageing method.
SELECT species_code, ageing_method, common_name, max(age) AS max_age
FROM specimens JOIN bio_samples USING (sample_id) JOIN species_codes USING (species_code)
WHERE age IS NOT NULL AND ageing_method IS NOT NULL AND (taxon = 'rockfish' OR species_code = '228')
GROUP BY ALL
