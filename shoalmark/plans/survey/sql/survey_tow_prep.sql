-- The usable tows with filled gear measurements, merged double entries, strata and densities.
-- uses: trawl_sets
WITH measured AS (
    SELECT set_id, series_code, vessel_id, survey_year, stratum_id, name, CASE WHEN amount > 0 THEN amount END AS amount
    FROM (SELECT *, unnest(['door', 'distance', 'speed', 'hours']) AS name,
                 unnest([door_m, distance_km, speed_kmh, hours]) AS amount
          FROM trawl_sets)
), filled AS (
    SELECT set_id, name, coalesce(amount,
               avg(amount) OVER (PARTITION BY name, series_code, vessel_id, survey_year, stratum_id),
               avg(amount) OVER (PARTITION BY name, series_code, vessel_id, survey_year),
               avg(amount) OVER (PARTITION BY name, series_code, vessel_id)) AS amount
    FROM measured
), gear AS (
    SELECT set_id, coalesce(max(amount) FILTER (name = 'door'), 61.6) AS door,
           coalesce(max(amount) FILTER (name = 'distance'),
                    max(amount) FILTER (name = 'speed') * max(amount) FILTER (name = 'hours')) AS distance
    FROM filled
    GROUP BY set_id
), tows AS (
    SELECT min(set_id) AS set_id, CASE WHEN count(DISTINCT kg) > 1 THEN sum(kg) ELSE min(kg) END AS weight_kg
    FROM trawl_sets
    GROUP BY bio_trip_id, set_no
)
SELECT set_id, series_code, survey_year,
       coalesce(stratum_id, (
           SELECT min(strata.stratum_id) FROM survey_strata AS strata
           WHERE strata.survey_id = trawl_sets.survey_id
             AND min_depth_m < coalesce(start_depth_m, end_depth_m, sensor_depth_m)
             AND max_depth_m >= coalesce(start_depth_m, end_depth_m, sensor_depth_m)
       )) AS stratum_id,
       door AS door_m, distance AS distance_km, weight_kg, coalesce(weight_kg / (distance * door / 1000), 0) AS density
FROM tows JOIN trawl_sets USING (set_id) JOIN gear USING (set_id)
