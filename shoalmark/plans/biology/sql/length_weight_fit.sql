-- The log-log length-weight line after removing externally studentised residuals beyond 3.
WITH fish AS (
    SELECT species_code, sex, weight_g / 1000 AS kg, ln(length_mm / 10) AS x, ln(weight_g / 1000) AS y
    FROM specimens JOIN bio_samples USING (sample_id)
    WHERE sex IN (1, 2) AND length_mm > 0 AND weight_g > 0 AND trip_type IN (2, 3) AND major BETWEEN 3 AND 9
), residuals AS (
    SELECT *, count(*) OVER whole AS size, y - regr_intercept(y, x) OVER whole - regr_slope(y, x) OVER whole * x AS e,
           1 - 1 / count(*) OVER whole - pow(x - avg(x) OVER whole, 2) / regr_sxx(y, x) OVER whole AS freedom
    FROM fish
    WINDOW whole AS (PARTITION BY species_code, sex)
    QUALIFY size >= 10 AND min(x) OVER whole < max(x) OVER whole
), kept AS (
    SELECT *, (sum(e * e) OVER (PARTITION BY species_code, sex) - e * e / freedom) / (size - 3) * freedom AS variance
    FROM residuals
    QUALIFY NOT (variance > 1e-14 AND e * e > 9 * variance)
), fits AS (
    SELECT species_code, sex, count(*) AS n, max(size) - count(*) AS n_removed, avg(kg) AS mean_kg, avg(x) AS mean_x,
           avg(y) AS mean_y, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS b, regr_sxx(y, x) AS sxx,
           regr_syy(y, x) AS syy
    FROM kept
    GROUP BY ALL
)
SELECT species_code, sex, n, n_removed, mean_y - b * mean_x AS a, b,
       sqrt(abs(syy - b * b * sxx) / (n - 2) * (1 / n + mean_x * mean_x / sxx)) AS se_a,
       sqrt(abs(syy - b * b * sxx) / (n - 2) / sxx) AS se_b, mean_kg
FROM fits
