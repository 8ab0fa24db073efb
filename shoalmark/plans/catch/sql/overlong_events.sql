-- The distinct event times that lie more than a day apart.
SELECT DISTINCT database_name, trip_id, event_id, start_time, end_time,
       date_diff('minute', start_time, end_time) AS effort_min
FROM merged_catch
WHERE abs(date_diff('minute', start_time, end_time)) > 1440
