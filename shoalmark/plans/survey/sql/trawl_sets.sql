-- The usable trawl sets with their position, duration and weight of the species.
SELECT *, -(lon_deg + lon_min / 60) AS x, lat_deg + lat_min / 60 AS y,
       date_diff('microsecond', start_time, end_time) / 3600e6 AS hours,
       coalesce(list_sum([entry.weight_kg FOR entry IN catches IF entry.species_code = '396']), 0) AS kg
FROM survey_sets
WHERE gear_code = 1 AND coalesce(usability, 0) IN (0, 1, 2, 6)
