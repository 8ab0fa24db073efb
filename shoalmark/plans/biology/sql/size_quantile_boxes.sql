-- Exact quantile boxes of age, length and weight.
WITH sizes AS (
    SELECT species_code, CASE WHEN trip_type IN (2, 3) THEN 'survey' ELSE 'commercial' END AS origin,
           year(sample_date)::INT AS year, sex, unnest(['age', 'length_mm', 'weight_g']) AS metric,
           unnest([age, length_mm, weight_g]) AS size
    FROM specimens JOIN bio_samples USING (sample_id)
    WHERE sex IN (1, 2) AND sample_date IS NOT NULL AND major BETWEEN 3 AND 9
), boxes AS (
    SELECT species_code, origin, year, sex, metric, count(*) AS n, avg(size) AS mean,
           quantile_cont(size, 0.05) AS q05, quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
           quantile_cont(size, 0.75) AS q75, quantile_cont(size, 0.95) AS q95, list(size) AS members
    FROM sizes
    WHERE size > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (members), 1.58 * (q75 - q25) / sqrt(n) AS notch,
       len([size FOR size IN members IF size < q05 - 1e-9 OR size > q95 + 1e-9]) AS n_outside
FROM boxes
