-- Each event's assessment area, gully and stock.
-- uses: fishing_event_records
WITH corners (place, x1, y1) AS (
    VALUES (1, -131.5::DOUBLE, 52.33333333::DOUBLE), (2, -132, 52.33333333), (3, -131, 51.5), (4, -130, 51.8),
           (5, -130, 52.16666667), (6, -131.2, 52.16666667)
), edges AS (
    SELECT here.x1, here.y1, there.x1 AS x2, there.y1 AS y2
    FROM corners AS here JOIN corners AS there ON there.place = here.place % 6 + 1
), moved AS (
    SELECT x, y,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
           OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS in_outline
    FROM (SELECT DISTINCT x, y FROM fishing_event_records) JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY x, y
), labelled AS (
    SELECT database_name, trip_id, event_id, major,
           CASE WHEN major = 3 OR minor = 25 THEN '3C' WHEN minor IN (26, 27) THEN '3D'
                WHEN major = 5 OR minor = 8 AND locality IN (0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 13) THEN '5AB'
                WHEN major IN (7, 8) OR minor = 8 AND locality IN (6, 11, 12, 14, 15) THEN '5CD'
                WHEN minor IN (31, 34) THEN '5ES' WHEN minor = 35 THEN '5EN'
                    WHEN major = 1 THEN 'SG' ELSE '' END AS assessment_area,
           CASE WHEN major = 5 OR minor = 8 AND locality IN (0, 1, 2, 7, 8, 9, 10, 13) THEN 'GS'
                WHEN minor = 8 AND locality IN (3, 4, 5) THEN 'MI'
                WHEN major IN (7, 8) OR minor = 8 AND locality IN (6, 11, 12, 14, 15) THEN 'MR' ELSE '' END AS gully,
           CASE WHEN in_outline OR (major, minor, locality) IN ((9, 34, 1), (9, 34, 5), (6, 8, 6), (6, 8, 12)) THEN 7
                ELSE major END AS major_adj
    FROM fishing_event_records LEFT JOIN moved USING (x, y)
)
SELECT database_name, trip_id, event_id, assessment_area, gully,
       CASE WHEN major IN (3, 4) THEN 'major-3+4' WHEN major IN (7, 8) THEN 'major-7+8'
           WHEN gully <> '' THEN 'gully-' || gully
            ELSE '' END AS area_group,
       major_adj,
       CASE WHEN major_adj = 1 THEN '4B' WHEN major_adj IN (3, 4) THEN '3CD' WHEN major_adj IN (5, 6) THEN '5AB'
            WHEN major_adj = 7 THEN '5C' WHEN major_adj IN (8, 9) THEN '5DE' ELSE 'UNK' END AS stock
FROM labelled
