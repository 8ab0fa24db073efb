-- Each ring's area and centroid, and whether it is a hole that repeats a solid.
-- uses: polygon_edges
WITH shifted AS (
    SELECT *, min(x1) OVER ring AS x0, min(y1) OVER ring AS y0
    FROM polygon_edges WINDOW ring AS (PARTITION BY polygon_id, ring_no)
), rings AS (
    SELECT layer, polygon_id, ring_no, is_hole, count(*)::INT AS n_vertices,
           abs(sum(radians(x2 - x1) * (sin(radians(y1)) + sin(radians(y2))))) * 6371 * 6371 / 2 AS area,
           x0 + sum((x1 + x2 - 2 * x0) * wedge) / nullif(3 * sum(wedge), 0) AS centre_x,
           y0 + sum((y1 + y2 - 2 * y0) * wedge) / nullif(3 * sum(wedge), 0) AS centre_y
    FROM (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS wedge FROM shifted)
    GROUP BY layer, polygon_id, ring_no, is_hole, x0, y0
)
SELECT polygon_id, ring_no, n_vertices, CASE WHEN is_hole THEN -area ELSE area END AS area_km2, centre_x, centre_y,
       is_hole AND EXISTS (
           SELECT 1 FROM rings AS solid
           WHERE solid.layer = rings.layer AND NOT solid.is_hole
             AND abs(solid.centre_x - rings.centre_x) <= 0.00001 AND abs(solid.centre_y - rings.centre_y) <= 0.00001
       ) AS redundant
FROM rings
