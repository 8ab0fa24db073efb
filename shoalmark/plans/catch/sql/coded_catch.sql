-- The catch rows with numeric area codes, fishery and gear numbers, and landed plus discarded kilograms.
WITH cleaned AS (
    SELECT *,
           translate(trim(fishery_sector, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS sector_name,
           translate(trim(gear, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS gear_name
    FROM merged_catch
)
SELECT *,
       coalesce(try_cast(major_code AS INT), 0) AS major,
       coalesce(try_cast(minor_code AS INT), 0) AS minor,
       coalesce(locality_code, 0) AS locality,
       coalesce(landed_kg, 0) + coalesce(discarded_kg, 0) AS kg,
       CASE WHEN sector_name IN ('GROUNDFISH TRAWL', 'JOINT VENTURE TRAWL') THEN 1
            WHEN sector_name = 'HALIBUT' THEN 2
            WHEN sector_name = 'SABLEFISH' THEN 3
            WHEN sector_name IN ('LINGCOD', 'SPINY DOGFISH', 'SCHEDULE II') THEN 4
            WHEN sector_name IN ('ROCKFISH INSIDE', 'ROCKFISH OUTSIDE', 'ZN') THEN 5
            WHEN sector_name = 'GROUNDFISH LONGLINE' THEN 8
            WHEN sector_name = 'FOREIGN' THEN 9
            WHEN sector_name IN ('HALIBUT AND SABLEFISH', 'K/L', 'K/ZN') AND gear_name = 'TRAP' THEN 3
            WHEN sector_name IN ('HALIBUT AND SABLEFISH', 'K/L') AND gear_name IN ('HOOK AND LINE', 'LONGLINE') THEN 2
            WHEN sector_name = 'K/ZN' AND gear_name IN ('HOOK AND LINE', 'LONGLINE') THEN 5
            ELSE 0 END AS fid,
       CASE gear_name WHEN 'BOTTOM TRAWL' THEN 1 WHEN 'UNKNOWN TRAWL' THEN 1 WHEN 'TRAP' THEN 2
            WHEN 'MIDWATER TRAWL' THEN 3 WHEN 'HOOK AND LINE' THEN 4 WHEN 'LONGLINE' THEN 5 ELSE 0 END AS gear_no
FROM cleaned
