-- The event totals after all four loads.
SELECT database_name, trip_id, event_id, min(best_date) AS event_date, count(*) AS n_rows,
       sum(coalesce(landed_kg, 0)) AS landed_kg, sum(coalesce(discarded_kg, 0)) AS discarded_kg,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT *, CASE WHEN loaded_at < '2000-01-01' THEN 1 WHEN loaded_at < '2007-01-01' THEN 2
                     WHEN loaded_at < '2016-07-01' THEN 3 ELSE 4 END AS load_no
      FROM merged_catch)
GROUP BY database_name, trip_id, event_id
