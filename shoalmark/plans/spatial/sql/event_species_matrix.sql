-- The twenty leading species of bottom trawling and the rest, in each positioned tow that caught the species.
-- uses: coded_catch
WITH used AS (
    SELECT * FROM coded_catch
    WHERE longitude < 0 AND latitude > 0 AND species_code IS NOT NULL AND gear_no = 1 AND kg > 0
), tows AS (
    SELECT database_name, trip_id, event_id, avg(longitude) AS x, avg(latitude) AS y, avg(nullif(depth_m, 0)) AS depth
    FROM used
    GROUP BY ALL
    HAVING bool_or(species_code = '396')
)
SELECT database_name, trip_id, event_id, x, y, depth AS depth_m, coalesce(named, 'other') AS species_code, sum(kg) AS kg
FROM used JOIN tows USING (database_name, trip_id, event_id)
LEFT JOIN (SELECT '396' AS named
           UNION (SELECT species_code FROM used GROUP BY species_code ORDER BY sum(kg) DESC, species_code LIMIT 20))
     ON named = used.species_code
GROUP BY ALL
