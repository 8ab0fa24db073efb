-- Dockside landings by trip, with the area voted level by level.
-- uses: coded_catch
WITH majors AS (
    SELECT database_name, trip_id, major FROM coded_catch WHERE major <> 0
    GROUP BY database_name, trip_id, major
    QUALIFY row_number() OVER (PARTITION BY database_name, trip_id ORDER BY count(*) DESC, major DESC) = 1
), minors AS (
    SELECT database_name, trip_id, major, minor FROM coded_catch JOIN majors USING (database_name, trip_id, major)
    WHERE minor <> 0
    GROUP BY database_name, trip_id, major, minor
    QUALIFY row_number() OVER (PARTITION BY database_name, trip_id ORDER BY count(*) DESC, minor DESC) = 1
), localities AS (
    SELECT database_name, trip_id, locality FROM coded_catch JOIN minors USING (database_name, trip_id, major, minor)
    WHERE locality <> 0
    GROUP BY database_name, trip_id, locality
    QUALIFY row_number() OVER (PARTITION BY database_name, trip_id ORDER BY count(*) DESC, locality DESC) = 1
), landings AS (
    SELECT database_name, trip_id, coalesce(sum(landed_kg), 0) AS dockside_kg,
           coalesce(sum(landed_kg) FILTER (species_code = '396'), 0) AS species_kg
    FROM coded_catch WHERE log_type = 'DMP'
    GROUP BY ALL
)
SELECT database_name, trip_id, coalesce(major, 0) AS major, coalesce(minor, 0) AS minor,
       coalesce(locality, 0) AS locality, dockside_kg, species_kg
FROM landings
LEFT JOIN majors USING (database_name, trip_id)
LEFT JOIN minors USING (database_name, trip_id, major)
LEFT JOIN localities USING (database_name, trip_id)
