-- Successful bottom tows, their catch, and all effort by depth bin.
-- uses: fishing_event_records
WITH tows AS (
    SELECT catch_kg, effort_min, coalesce(depth_m, avg(depth_m) OVER (PARTITION BY database_name, trip_id)) AS depth
    FROM fishing_event_records
    WHERE gear_no = 1
), bins AS (
    SELECT (25 * ceil(depth / 25))::INT AS depth_bin, count(*) FILTER (catch_kg > 0) AS n_tows,
           coalesce(sum(catch_kg) FILTER (catch_kg > 0), 0) / 1000 AS tonnes,
           coalesce(sum(effort_min) FILTER (effort_min BETWEEN 1 AND 1440), 0) / 60 AS effort_hours
    FROM tows
    WHERE depth > 0 AND depth <= 1200
    GROUP BY ALL
)
SELECT *, n_tows / nullif(sum(n_tows) OVER (), 0) AS tow_share,
       effort_hours / nullif(sum(effort_hours) OVER (), 0) AS effort_share,
       sum(n_tows) OVER (ORDER BY depth_bin) / nullif(sum(n_tows) OVER (), 0) AS cumulative_tows,
       sum(tonnes) OVER (ORDER BY depth_bin) / nullif(sum(tonnes) OVER (), 0) AS cumulative_catch
FROM bins
