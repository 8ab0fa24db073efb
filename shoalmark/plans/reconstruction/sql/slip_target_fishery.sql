-- The heaviest slip of each cell and the fishery that it suggests.
-- uses: weighed_slips
SELECT slip_year, period_code, area_code, subarea_code, gear_code, species_code AS target_code, kg AS target_kg,
       CASE WHEN gear_code IN (50, 51, 57, 59) THEN 1 WHEN gear_code IN (86, 90, 91, 92, 97, 98) THEN 3
            WHEN species_code = '614' THEN 2 WHEN species_code = '455' THEN 3 WHEN species_code IN ('044', '467') THEN 4
            WHEN gear_code IN (30, 31, 36, 40) THEN 5
            WHEN species_code IN ('394', '396', '405', '418', '440', '451') THEN 1
            WHEN species_code IN ('388', '401', '407', '424', '431', '433', '442') THEN 5 ELSE 0 END AS fid
FROM weighed_slips
WHERE species_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slip_year, period_code, area_code, subarea_code, gear_code
                           ORDER BY kg DESC, species_code) = 1
