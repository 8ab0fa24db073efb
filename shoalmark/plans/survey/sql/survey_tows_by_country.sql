-- The usable tows and their catch in national, foreign and unknown waters.
-- uses: trawl_sets, polygon_edges
WITH rings AS (
    SELECT set_id, polygon_id, is_hole,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
               AS on_border,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS within
    FROM trawl_sets JOIN polygon_edges ON layer = 'zone' AND y BETWEEN south AND north
    GROUP BY set_id, polygon_id, ring_no, is_hole
), inside AS (
    SELECT set_id FROM rings
    GROUP BY set_id, polygon_id
    HAVING bool_or(NOT is_hole AND (within OR on_border)) AND NOT bool_or(is_hole AND within AND NOT on_border)
)
SELECT series_code, survey_year, waters, count(*) AS n_tows, count(*) FILTER (kg > 0) AS n_positive,
       sum(kg) AS weight_kg
FROM (SELECT *, CASE WHEN x IS NULL OR y IS NULL THEN 'unknown' WHEN set_id IN (FROM inside) THEN 'national'
                     ELSE 'foreign' END AS waters
      FROM trawl_sets)
GROUP BY ALL
