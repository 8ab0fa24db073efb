-- Yearly proportions at age with every sample counting equally.
WITH fish AS (
    SELECT species_code, year(sample_date)::INT AS year, least(age, 60) AS age,
           1 / count(*) OVER (PARTITION BY sample_id) AS part,
           count(DISTINCT sample_id) OVER (PARTITION BY species_code, year(sample_date)) AS n_samples
    FROM specimens JOIN bio_samples USING (sample_id)
    WHERE age > 0 AND sample_date IS NOT NULL
)
SELECT species_code, year, age, count(*) AS n, n_samples, sum(part) / n_samples AS proportion
FROM fish
GROUP BY species_code, year, age, n_samples
