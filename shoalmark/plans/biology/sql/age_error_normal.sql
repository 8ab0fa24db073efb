-- The normal and the fixed-band ageing-error matrices.
-- uses: age_cv_smoothing
WITH weights AS (
    SELECT species_code, age, least(age + step, 45) AS possible_age,
           sum(CASE WHEN sd_age = 0 THEN (step = 0)::INT ELSE exp(-step * step / (2 * sd_age * sd_age)) END) AS weight
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM age_cv_smoothing)
    WHERE age <= 45 AND age + step > 0
    GROUP BY ALL
)
SELECT species_code, age, possible_age, weight / sum(weight) OVER (PARTITION BY species_code, age) AS normal_share,
       CASE WHEN possible_age <> age THEN 0.1 WHEN age IN (1, 45) THEN 0.9 ELSE 0.8 END::DOUBLE AS band_share
FROM weights
