-- The adjusted major and the stock of every combination of species, area codes and position, sampled or fished.
WITH places AS (
    SELECT species_code, major, minor, locality, longitude AS x, latitude AS y FROM bio_samples
    UNION
    SELECT species_code, try_cast(major_code AS INT), try_cast(minor_code AS INT), locality_code, longitude, latitude
    FROM merged_catch
), corners (place, x1, y1) AS (
    VALUES (1, -131.5::DOUBLE, 52.33333333::DOUBLE), (2, -132, 52.33333333), (3, -131, 51.5), (4, -130, 51.8),
           (5, -130, 52.16666667), (6, -131.2, 52.16666667)
), edges AS (
    SELECT here.x1, here.y1, there.x1 AS x2, there.y1 AS y2
    FROM corners AS here JOIN corners AS there ON there.place = here.place % 6 + 1
), moved AS (
    SELECT x, y,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
           OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS in_outline
    FROM (SELECT DISTINCT x, y FROM places) JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY x, y
), adjusted AS (
    SELECT *, CASE WHEN species_code IN ('396', '440')
                        AND (in_outline OR major = 9 AND minor = 34 AND locality IN (1, 5)
                             OR major = 6 AND minor = 8 AND locality IN (6, 12)) THEN 7 ELSE major END AS major_adj
    FROM places LEFT JOIN moved USING (x, y)
), stocks (codes, majors, stock) AS (
    VALUES (['396', '405', '440', '442', '467'], [1], '4B'), (['396', '405'], [3, 4], '3CD'),
           (['396', '405', '467'], [5, 6], '5AB'), (['396'], [7], '5C'), (['396'], [8, 9], '5DE'),
           (['394', '455', '602'], [1, 3, 4, 5, 6, 7, 8, 9], 'CST'), (['225'], [1], 'GULF'),
           (['225'], [3, 4, 5, 6, 7, 8, 9], 'OFFS'), (['440', '467'], [3], '3C'), (['467'], [4], '3D'),
           (['467'], [7, 8, 9], '5CDE'), (['405', '440', '442'], [7, 8], '5CD'), (['405', '440', '442'], [9], '5E'),
           (['440'], [4, 5, 6], '3D5AB'), (['442'], [3, 4, 5], '3CD5A'), (['442'], [6], '5B')
)
SELECT species_code, [major, minor, locality, x, y] AS place, major_adj, coalesce(stock, 'UNK') AS stock
FROM adjusted LEFT JOIN stocks ON species_code IN codes AND major_adj IN majors
