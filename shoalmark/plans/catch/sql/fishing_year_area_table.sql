-- Tonnes by species and April-to-March fishing year, with the major areas as columns.
-- uses: coded_catch
SELECT species_code, coalesce(year(best_date - INTERVAL 3 MONTH), 9999)::INT AS fishing_year,
       sum(kg / 1000) FILTER (major_code = '01') AS area_4b,
       sum(kg / 1000) FILTER (major_code = '03') AS area_3c,
       sum(kg / 1000) FILTER (major_code = '04') AS area_3d,
       sum(kg / 1000) FILTER (major_code = '05') AS area_5a,
       sum(kg / 1000) FILTER (major_code = '06') AS area_5b,
       sum(kg / 1000) FILTER (major_code = '07') AS area_5c,
       sum(kg / 1000) FILTER (major_code = '08') AS area_5d,
       sum(kg / 1000) FILTER (major_code = '09') AS area_5e,
       sum(kg / 1000) FILTER (coalesce(major_code, '') NOT IN ('01', '03', '04', '05', '06', '07', '08', '09'))
           AS area_unknown,
       sum(kg / 1000) AS total
FROM coded_catch
WHERE species_code IS NOT NULL
GROUP BY ALL
