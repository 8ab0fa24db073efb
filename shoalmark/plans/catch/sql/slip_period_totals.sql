-- The valid slips and their tonnes by year, period, area, gear and species.
SELECT slip_year, coalesce(period_code, 0) AS period_code, coalesce(area_code, 0) AS area_code,
       coalesce(gear_code, 0) AS gear_code, species_code, count(*) AS n_slips, sum(weight / per_tonne) AS tonnes
FROM landing_slips
JOIN (VALUES ('PND', 2204.59), ('KGM', 1000), ('MET', 1)) AS units (unit, per_tonne)
     ON unit = upper(trim(weight_unit, ' '))
WHERE species_code <> '' AND weight >= 0
GROUP BY 1, 2, 3, 4, 5
