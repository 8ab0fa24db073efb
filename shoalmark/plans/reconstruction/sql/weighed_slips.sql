-- The landing slips with a positive weight in kilograms, their major area, and 0 for missing codes.
SELECT * FROM (
    SELECT slip_year, coalesce(period_code, 0) AS period_code, coalesce(area_code, 0) AS area_code,
           coalesce(subarea_code, 0) AS subarea_code, coalesce(gear_code, 0) AS gear_code, species_code,
           utilization_code,
           CASE upper(trim(weight_unit, ' ')) WHEN 'PND' THEN weight / 2.20459::DOUBLE WHEN 'KGM' THEN weight
                WHEN 'MET' THEN weight * 1000 END AS kg,
           CASE WHEN area_code BETWEEN 12 AND 20 OR area_code IN (28, 29) THEN 1 WHEN area_code BETWEEN 21 AND 24 THEN 3
                WHEN area_code BETWEEN 25 AND 27 THEN 4 WHEN area_code IN (10, 11) THEN 5
                WHEN area_code IN (7, 8, 9, 30) THEN 6 WHEN area_code = 6 THEN 7 WHEN area_code IN (1, 3, 4, 5) THEN 8
                WHEN area_code = 2 THEN 9 ELSE 0 END AS major
    FROM landing_slips
)
WHERE kg > 0
