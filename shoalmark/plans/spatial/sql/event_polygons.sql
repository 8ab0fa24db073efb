-- Each event position paired with the locality and substrate polygons that contain it.
-- uses: fishing_event_records, polygon_edges
WITH rings AS (
    SELECT x, y, layer, polygon_id, is_hole,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
               AS on_border,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS within
    FROM (SELECT DISTINCT x, y FROM fishing_event_records)
    JOIN (FROM polygon_edges WHERE layer IN ('locality', 'substrate')) ON y BETWEEN south AND north
    GROUP BY x, y, layer, polygon_id, ring_no, is_hole
)
SELECT x, y, layer, polygon_id
FROM rings
GROUP BY ALL
HAVING bool_or(NOT is_hole AND (within OR on_border)) AND NOT bool_or(is_hole AND within AND NOT on_border)
