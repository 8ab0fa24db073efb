-- Each survey's dates, trips, vessels and sets.
SELECT series_code, survey_id, survey_year, min(coalesce(start_time, end_time))::DATE AS first_day,
       max(coalesce(start_time, end_time))::DATE AS last_day, count(DISTINCT bio_trip_id) AS n_trips,
       count(DISTINCT vessel_id) AS n_vessels, count(*) AS n_sets
FROM survey_sets
GROUP BY ALL
