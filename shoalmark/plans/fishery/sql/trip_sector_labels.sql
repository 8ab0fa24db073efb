-- One fishery number and one capitalised label per trip.
WITH trips AS (
    SELECT trip_id, count(*)::INT AS n_fisheries,
           min(CASE licence.code WHEN 23 THEN 1 WHEN 21 THEN 2 WHEN 17 THEN 3 WHEN 24 THEN 5 ELSE 4 END) AS fid,
           CASE WHEN count(*) = 1 THEN min(licence.name)
               ELSE min(licence.name) || ' & ' || max(licence.name) END AS names
    FROM (SELECT trip_id, unnest(fisheries) AS licence FROM fishing_trips)
    WHERE licence.code IN (17, 21, 23, 24, 52, 57, 59)
    GROUP BY trip_id
)
SELECT trip_id, n_fisheries, fid,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(names), ' ')], ' ') AS sector
FROM trips
