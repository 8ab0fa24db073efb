-- The coastal fish with their year, sorting status and stock.
-- uses: seamounts
SELECT specimen_id, sample_id, species_code, year(coalesce(sample_date, trip_start))::INT AS year,
       coalesce(trip_type, 0) AS trip_type, coalesce(sex, 0) AS sex, age,
       CASE WHEN length_mm > 0 THEN length_mm / 10 END AS length_cm,
       CASE WHEN weight_g > 0 THEN weight_g / 1000 END AS weight_kg,
       CASE WHEN category_code IN (0, 1) AND source_code IN (1, 2, 3) THEN ['U', 'K', 'D'][source_code]
            WHEN category_code = 1 AND source_code IS NULL THEN 'U'
            WHEN category_code = 3 AND coalesce(source_code, 2) = 2 THEN 'K'
            WHEN category_code = 4 AND coalesce(source_code, 3) = 3 THEN 'D' ELSE 'Z' END AS sort_code,
       CASE WHEN major = 1 THEN '4B' WHEN major IN (3, 4) THEN '3CD' WHEN major IN (5, 6) THEN '5AB'
            WHEN major = 7 THEN '5C' WHEN major IN (8, 9) THEN '5DE' ELSE 'UNK' END AS stock
FROM specimens JOIN bio_samples USING (sample_id) ANTI JOIN seamounts USING (major, minor, locality)
