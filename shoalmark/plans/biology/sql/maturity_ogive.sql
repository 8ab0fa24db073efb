-- The observed share of mature fish at each age.
-- uses: trusted_ages
SELECT *, n_mature / n AS proportion,
       row_number() OVER (PARTITION BY species_code, sex ORDER BY abs(2 * n_mature - n) / n, age) = 1 AS nearest_half
FROM (
    SELECT species_code, sex, age, count(*) AS n, count(*) FILTER (maturity >= 3) AS n_mature
    FROM trusted_ages JOIN bio_samples USING (sample_id, species_code)
    WHERE methods = 'strict' AND maturity BETWEEN 1 AND 7 AND trip_type BETWEEN 1 AND 5
      AND sample_type IN (1, 2, 6, 7) AND category_code = 1
    GROUP BY ALL
)
