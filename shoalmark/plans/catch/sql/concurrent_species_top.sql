-- The twenty heaviest listed species of each gear class.
-- uses: hauled_catch
WITH totals AS (
    SELECT CASE WHEN gear_name IN ('BOTTOM TRAWL', 'UNKNOWN TRAWL') THEN 1 WHEN gear_name = 'MIDWATER TRAWL' THEN 2
                WHEN gear_name IN ('HOOK AND LINE', 'LONGLINE', 'LONGLINE OR HOOK AND LINE') THEN 3
                WHEN gear_name = 'TRAP' THEN 4 ELSE 0 END AS gear_class,
           species_code, sum(hauled_kg) AS kg
    FROM hauled_catch
    WHERE best_date BETWEEN DATE '1996-02-17' AND DATE '2021-12-31' AND coalesce(depth_m, 0) BETWEEN 0 AND 1200
      AND major_code IN ('01', '03', '04', '05', '06', '07', '08', '09')
      AND species_code NOT IN ('004', '848', '849', '999', 'XXX')
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * kg / sum(kg) OVER (PARTITION BY gear_class) AS percent FROM totals
)
SELECT gear_class, row_number() OVER (PARTITION BY gear_class ORDER BY kg DESC, species_code)::INT AS rank,
       species_code, common_name, kg / 1000 AS tonnes, percent
FROM shares JOIN species_codes USING (species_code)
WHERE kg > 0
QUALIFY rank <= 20
