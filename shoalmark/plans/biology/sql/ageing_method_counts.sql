-- The aged fish and their samples by trip type, ageing method and sex.
SELECT species_code, coalesce(trip_type, 999) AS trip_type, coalesce(ageing_method, 999) AS ageing_method,
       coalesce(sex, 999) AS sex, count(*) AS n_fish, count(DISTINCT sample_id) AS n_samples
FROM specimens JOIN bio_samples USING (sample_id)
WHERE age > 0
GROUP BY 1, 2, 3, 4
