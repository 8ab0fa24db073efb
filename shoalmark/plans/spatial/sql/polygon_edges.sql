-- Every edge of every ring, with the latitudes that it spans.
SELECT *, least(y1, y2) AS south, greatest(y1, y2) AS north
FROM (
    SELECT layer, polygon_id, ring_no, is_hole, x AS x1, y AS y1,
           coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2, coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
    FROM area_polygons
    WINDOW ring AS (PARTITION BY polygon_id, ring_no ORDER BY pos)
)
