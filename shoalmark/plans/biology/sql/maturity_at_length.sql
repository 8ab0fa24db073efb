-- The observed share of mature fish in each class of two centimetres.
SELECT *, n_mature / n AS proportion,
       row_number() OVER (PARTITION BY species_code, sex ORDER BY abs(2 * n_mature - n) / n, length_cm) = 1
           AS nearest_half
FROM (
    SELECT species_code, sex, 2 * ceil(length_mm / 20)::INT AS length_cm, count(*) AS n,
           count(*) FILTER (maturity >= 3) AS n_mature
    FROM specimens JOIN bio_samples USING (sample_id)
    WHERE sex IN (1, 2) AND length_mm > 0 AND maturity BETWEEN 1 AND 7 AND trip_type BETWEEN 1 AND 5
      AND sample_type IN (1, 2, 6, 7) AND category_code = 1
    GROUP BY ALL
)
