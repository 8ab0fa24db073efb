-- Each event's area codes according to the lowest locality polygon that contains it.
-- uses: fishing_event_records, event_polygons
WITH mapped AS (
    SELECT x, y, polygon_id, codes
    FROM (SELECT x, y, min(polygon_id) AS polygon_id FROM event_polygons WHERE layer = 'locality' GROUP BY x, y)
    JOIN (SELECT polygon_id, [min(major), min(minor), min(locality)] AS codes FROM area_polygons GROUP BY polygon_id)
         USING (polygon_id)
)
SELECT database_name, trip_id, event_id, polygon_id, chosen[1] AS major, chosen[2] AS minor, chosen[3] AS locality,
       chosen IS DISTINCT FROM recorded AS changed
FROM (SELECT *, [major, minor, locality] AS recorded, coalesce(codes, [major, minor, locality]) AS chosen
      FROM fishing_event_records LEFT JOIN mapped USING (x, y))
