-- How deeply each contour ring lies within others.
-- uses: polygon_edges
WITH edges AS (
    SELECT *, count(*) OVER (PARTITION BY polygon_id) AS n FROM polygon_edges WHERE layer = 'contour' QUALIFY n >= 25
), tests AS (
    SELECT inner_id, size, polygon_id AS outer_id,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
           OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS covered
    FROM (SELECT polygon_id AS inner_id, n AS size, row_number() OVER () AS vertex, x1 AS x, y1 AS y FROM edges)
    JOIN edges ON y BETWEEN south AND north
    GROUP BY inner_id, size, vertex, polygon_id
), nested AS (
    SELECT inner_id, outer_id FROM tests WHERE covered AND inner_id <> outer_id GROUP BY inner_id, outer_id, size
    HAVING count(*) = size
), depths AS (
    SELECT polygon_id, count(outer_id)::INT AS n_containers
    FROM (SELECT DISTINCT polygon_id FROM edges) LEFT JOIN nested ON inner_id = polygon_id
    GROUP BY polygon_id
)
SELECT polygon_id, n_containers,
       (SELECT outer_id FROM nested JOIN depths AS container ON container.polygon_id = outer_id
        WHERE inner_id = depths.polygon_id ORDER BY container.n_containers DESC, outer_id LIMIT 1) AS parent_id,
       n_containers % 2 = 1 AS is_hole
FROM depths
