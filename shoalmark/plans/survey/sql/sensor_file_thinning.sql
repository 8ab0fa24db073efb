-- Every thirtieth record of each sensor file.
SELECT datafile, row_number() OVER (PARTITION BY datafile ORDER BY read_at, attribute_code, reading NULLS FIRST)
    AS line_no,
       read_at, attribute_code, reading
FROM sensor_readings
QUALIFY line_no % 30 = 0
