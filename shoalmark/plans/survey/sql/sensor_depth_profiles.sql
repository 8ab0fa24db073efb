-- The mean of each water property at each metre of depth.
WITH averages AS (
    SELECT set_id, datafile, read_at, attribute_code, avg(reading) AS reading
    FROM sensor_readings
    WHERE set_id IS NOT NULL AND reading IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, nullif(reading, 0) AS value,
           coalesce(ceil(max(reading) FILTER (attribute_code = 2) OVER (PARTITION BY set_id, datafile, read_at)),
               0)::INT AS depth_m
    FROM averages
)
SELECT set_id, datafile, depth_m, count(DISTINCT read_at) AS n_moments,
       avg(value) FILTER (attribute_code = 1) AS temperature, avg(value) FILTER (attribute_code = 3) AS salinity,
       avg(value) FILTER (attribute_code = 4) AS oxygen, avg(value) FILTER (attribute_code = 5) AS conductivity,
       avg(value) FILTER (attribute_code = 6) AS ph, avg(value) FILTER (attribute_code = 11) AS pressure,
       avg(value) FILTER (attribute_code = 12) AS density
FROM placed
GROUP BY ALL
