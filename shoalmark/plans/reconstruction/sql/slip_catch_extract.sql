-- Yearly line and trap kilograms by major area, from landing slips.
-- uses: weighed_slips, slip_target_fishery
WITH slips AS (
    SELECT slip_year AS year, major, fid, species_code, kg,
           coalesce(utilization_code, 0) NOT IN (6, 22, 23, 24, 27, 28) AS is_landed,
           CASE WHEN species_code = '396' THEN 1 WHEN taxon = 'rockfish' THEN 2 WHEN species_code = '614' THEN 3
                WHEN species_code IN ('454', '455') THEN 4 WHEN species_code IN ('042', '044') THEN 5
                WHEN species_code = '467' THEN 6 END AS class_no
    FROM weighed_slips
    JOIN slip_target_fishery USING (slip_year, period_code, area_code, subarea_code, gear_code)
    LEFT JOIN species_codes USING (species_code)
    WHERE slip_year < 2006 AND species_code IS NOT NULL
), heaviest AS (
    SELECT year, major, [1, 1, 2, 3, 4, 4][class_no] AS suggested
    FROM slips
    WHERE fid = 0 AND is_landed AND class_no IS NOT NULL
    GROUP BY year, major, class_no
    QUALIFY row_number() OVER (PARTITION BY year, major ORDER BY round(sum(kg), 6) DESC, class_no) = 1
), assigned AS (
    SELECT * REPLACE (CASE WHEN fid = 0 THEN suggested ELSE fid END AS fid) FROM slips
    LEFT JOIN heaviest USING (year, major)
)
SELECT year, major, fid,
       coalesce(sum(kg) FILTER (is_landed AND class_no = 1), 0) AS landed,
       coalesce(sum(kg) FILTER (NOT is_landed AND class_no = 1), 0) AS discard,
       coalesce(sum(kg) FILTER (is_landed AND class_no = 2), 0) AS orf,
       coalesce(sum(kg) FILTER (is_landed AND ([1, 1, 2, 3, 4, 4][class_no] = fid
           OR fid = 5 AND species_code IN ('407', '424', '431', '433', '442'))), 0) AS target
FROM assigned
WHERE fid BETWEEN 2 AND 5
GROUP BY ALL
