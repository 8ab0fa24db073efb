-- The sampled trips matched to the register by hail number, vessel and date.
-- uses: coded_catch
WITH sampled AS (
    SELECT bio_trip_id, min(CASE WHEN regexp_full_match(text, '[0-9]+') THEN try_cast(text AS HUGEINT) END) AS hail,
           min(vessel_id) AS vessel, min(trip_start) AS day
    FROM (SELECT *, trim(split_part(hail_in_no, '/', 1), ' ') AS text FROM bio_samples)
    GROUP BY bio_trip_id
    HAVING count(hail_in_no) > 0
), register AS (
    SELECT try_cast(text AS HUGEINT) AS hail, trip_id, vessel_id, coalesce(trip_start, trip_end)::DATE AS sailed
    FROM (SELECT *, trim(split_part(hail_no, '/', 1), ' ') AS text FROM fishing_trips)
    WHERE regexp_full_match(text, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY hail ORDER BY trip_id) = 1
)
SELECT bio_trip_id, trip_id,
       CASE WHEN trip_id IS NULL THEN 'none' WHEN day = sailed THEN 'day' ELSE 'month' END AS match_level,
       CASE WHEN trip_id IS NOT NULL THEN coalesce(kg, 0) END AS catch_kg
FROM sampled
LEFT JOIN register ON sampled.hail = register.hail AND vessel = vessel_id AND last_day(day) = last_day(sailed)
LEFT JOIN (SELECT trip_id, sum(kg) AS kg FROM coded_catch WHERE species_code = '396' GROUP BY trip_id) USING (trip_id)
