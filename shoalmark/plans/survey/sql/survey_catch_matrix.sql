-- Every usable tow against every rockfish species.
WITH tows AS (
    SELECT set_id, stratum_id, CASE WHEN door_m > 0 THEN door_m ELSE 72 END AS width,
           CASE WHEN distance_km > 0 THEN distance_km
                ELSE CASE WHEN speed_kmh > 0 THEN speed_kmh
                    ELSE 5.7 END * date_diff('minute', start_time, end_time) / 60
           END AS length
    FROM survey_sets
    WHERE gear_code = 1 AND coalesce(usability, 1) IN (1, 2, 6)
), hauls AS (
    SELECT set_id, entry.species_code, sum(entry.weight_kg) AS kg, sum(entry.pieces) AS counted
    FROM (SELECT set_id, unnest(catches) AS entry FROM survey_sets)
    GROUP BY ALL
)
SELECT set_id, species_code, stratum_id, coalesce(kg, 0) AS weight_kg, coalesce(counted, 0)::BIGINT AS pieces,
       CASE WHEN length > 0 THEN coalesce(kg, 0) / (length * width / 1000) ELSE 0 END AS density
FROM (SELECT * FROM tows, species_codes WHERE taxon = 'rockfish') LEFT JOIN hauls USING (set_id, species_code)
