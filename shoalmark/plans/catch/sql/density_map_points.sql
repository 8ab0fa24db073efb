-- The dated and positioned events with their effort and catch.
-- uses: hauled_catch
SELECT * FROM (
    SELECT database_name, trip_id, event_id, min(best_date) AS event_date, avg(longitude) AS x, avg(latitude) AS y,
           avg(coalesce(depth_m, 0)) AS depth_m,
           avg(coalesce(date_diff('microsecond', start_time, end_time) / 60e6, 0)) AS effort_min,
           coalesce(sum(hauled_kg) FILTER (species_code = '396'), 0) AS catch_kg, sum(hauled_kg) AS total_kg
    FROM hauled_catch
    GROUP BY database_name, trip_id, event_id
)
WHERE event_date IS NOT NULL AND depth_m <= 1600 AND abs(x) > 1 AND abs(y) > 1
