-- One row per event: voted area codes, fishery, position, effort and catch.
-- uses: coded_catch
WITH votes AS (
    SELECT database_name, trip_id, event_id, level, code, count(*) AS n
    FROM (SELECT *, unnest(['major', 'minor', 'locality']) AS level, unnest([major, minor, locality]) AS code
          FROM coded_catch)
    WHERE code <> 0
    GROUP BY ALL
), winners AS (
    SELECT database_name, trip_id, event_id,
           first(code ORDER BY n DESC, code DESC) FILTER (level = 'major') AS major,
           first(code ORDER BY n DESC, code DESC) FILTER (level = 'minor') AS minor,
           first(code ORDER BY n DESC, code DESC) FILTER (level = 'locality') AS locality
    FROM votes
    GROUP BY ALL
), measures AS (
    SELECT database_name, trip_id, event_id, max(fid) AS fid, max(gear_no) AS gear_no,
           min(best_date) AS event_date, min(vessel_id) AS vessel_id,
           max(nullif(longitude, 0)) AS x, max(nullif(latitude, 0)) AS y, max(nullif(depth_m, 0)) AS depth_m,
           coalesce(date_diff('minute', min(start_time), max(end_time)), 0) AS effort_min,
           coalesce(sum(kg) FILTER (species_code = '396'), 0) AS catch_kg
    FROM coded_catch
    GROUP BY database_name, trip_id, event_id
)
SELECT database_name, trip_id, event_id,
       coalesce(major, 0) AS major, coalesce(minor, 0) AS minor, coalesce(locality, 0) AS locality,
       fid, gear_no, event_date, vessel_id, x, y, depth_m, effort_min, catch_kg
FROM measures LEFT JOIN winners USING (database_name, trip_id, event_id)
