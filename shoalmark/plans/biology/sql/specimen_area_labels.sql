-- Every coastal fish with the areas, polygon and stock of its sample.
-- uses: specimen_extract, assessed_stocks, polygon_edges
WITH rings AS (
    SELECT sample_id, polygon_id, is_hole,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS within
    FROM (SELECT sample_id, longitude AS x, latitude AS y FROM bio_samples)
    JOIN (FROM polygon_edges WHERE layer = 'locality') ON y BETWEEN south AND north
    GROUP BY sample_id, polygon_id, ring_no, is_hole
), inside AS (
    SELECT sample_id, polygon_id FROM rings GROUP BY ALL
    HAVING bool_or(NOT is_hole AND (within OR on_border)) AND NOT bool_or(is_hole AND within AND NOT on_border)
)
SELECT specimen_id, species_code,
       CASE WHEN major = 3 OR minor = 25 THEN '3C' WHEN minor IN (26, 27) THEN '3D'
            WHEN major = 5 OR minor = 8 AND locality IN (0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 13) THEN '5AB'
            WHEN major IN (7, 8) OR minor = 8 AND locality IN (6, 11, 12, 14, 15) THEN '5CD'
            WHEN minor IN (31, 34) THEN '5ES' WHEN minor = 35 THEN '5EN' WHEN major = 1 THEN 'SG'
            ELSE '' END AS assessment_area,
       CASE WHEN major = 5 OR minor = 8 AND locality IN (0, 1, 2, 7, 8, 9, 10, 13) THEN 'GS'
            WHEN minor = 8 AND locality IN (3, 4, 5) THEN 'MI'
            WHEN major IN (7, 8) OR minor = 8 AND locality IN (6, 11, 12, 14, 15) THEN 'MR' ELSE '' END AS gully,
       polygon_id, coalesce(label, '') AS polygon_label, major_adj, assessed_stocks.stock
FROM specimen_extract
JOIN (SELECT *, [major, minor, locality, longitude, latitude] AS place FROM bio_samples) USING (sample_id, species_code)
JOIN assessed_stocks USING (species_code, place)
LEFT JOIN (SELECT sample_id, min(polygon_id) AS polygon_id FROM inside GROUP BY sample_id) USING (sample_id)
LEFT JOIN (SELECT polygon_id, min(label) AS label FROM area_polygons GROUP BY polygon_id) USING (polygon_id)
