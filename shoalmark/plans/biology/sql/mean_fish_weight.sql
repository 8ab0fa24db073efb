-- The mean commercial fish weight, averaged up through samples, trips, quarters and years.
WITH fish AS (
    SELECT species_code, gear_code, sex, year(trip_start) AS year, quarter(trip_start) AS quarter, bio_trip_id,
           sample_id,
           catch_kg, ln(length_mm) AS x, CASE WHEN weight_g > 0 THEN ln(weight_g) END AS y
    FROM specimens JOIN bio_samples USING (sample_id)
    WHERE sex IN (1, 2) AND length_mm > 0 AND trip_type IN (1, 4, 5) AND gear_code IN (1, 2, 4, 5, 6)
        AND category_code = 1
      AND sample_type IN (1, 2, 6, 7) AND major IN (1, 3, 4, 5, 6, 7, 8, 9) AND catch_kg > 0
          AND year(trip_start) >= 2007
), fits AS (
    SELECT species_code, gear_code, sex, avg(x) AS mean_x, avg(y) AS mean_y,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) ELSE 0 END AS b
    FROM fish
    WHERE y IS NOT NULL
    GROUP BY ALL
), samples AS (
    SELECT species_code, gear_code, sex, year, quarter, bio_trip_id, sample_id, catch_kg,
           avg(exp(mean_y + b * (x - mean_x))) AS grams
    FROM fish JOIN fits USING (species_code, gear_code, sex)
    GROUP BY ALL
), trips AS (
    SELECT species_code, gear_code, sex, year, quarter, bio_trip_id, sum(catch_kg) AS kg,
           sum(grams * catch_kg) / sum(catch_kg) AS grams
    FROM samples
    GROUP BY ALL
), quarters AS (
    SELECT species_code, gear_code, sex, year, quarter, sum(grams * kg) / sum(kg) AS grams FROM trips GROUP BY ALL
)
SELECT species_code, gear_code, count(*)::INT AS n_years, avg(grams) / 1000 AS mean_kg
FROM (SELECT species_code, gear_code, year, avg(grams) AS grams FROM quarters GROUP BY ALL)
GROUP BY ALL
