-- The successful events and their catch on each seabed type.
-- uses: fishing_event_records, event_polygons
WITH labels AS (
    SELECT label, label NOT IN ('Unknown', 'Land') AS is_seabed, count(catch_kg) AS n_events,
           coalesce(sum(catch_kg), 0) AS kg
    FROM (SELECT DISTINCT polygon_id, label FROM area_polygons WHERE layer = 'substrate')
    LEFT JOIN (FROM fishing_event_records JOIN event_polygons USING (x, y) WHERE catch_kg > 0) USING (polygon_id)
    GROUP BY label
)
SELECT label, n_events, kg AS catch_kg,
       CASE WHEN is_seabed THEN 100
           * n_events / nullif(sum(n_events) OVER (PARTITION BY is_seabed), 0) END AS event_percent,
       CASE WHEN is_seabed THEN 100 * kg / nullif(sum(kg) OVER (PARTITION BY is_seabed), 0) END AS catch_percent
FROM labels
