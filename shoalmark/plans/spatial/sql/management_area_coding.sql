-- The species' rows and tonnes by quota region and year.
-- uses: coded_catch
SELECT CASE
           WHEN a IN (21, 23, 24, 121, 123) OR a = 124 AND s IN (1, 2, 3) OR a = 125 AND s = 6 THEN '3C'
           WHEN a IN (25, 26, 126) OR a = 27 AND s BETWEEN 2 AND 11 OR a = 124 AND s = 4
               OR a = 125 AND s BETWEEN 1 AND 5
                OR a = 127 AND s IN (1, 2) THEN '3D'
           WHEN a BETWEEN 13 AND 20 OR a IN (28, 29) OR a = 12 AND s <> 14 THEN '4B'
           WHEN a IN (11, 111) OR (a, s) IN ((12, 14), (27, 1), (127, 3), (127, 4), (130, 1)) THEN '5A'
           WHEN a IN (6, 106) OR a = 2 AND s BETWEEN 1 AND 19 OR (a, s) IN ((102, 2), (102, 3), (105, 2), (107, 1))
                OR y BETWEEN 92.9445665 + 0.3163707 * x AND 52.33333
                   AND x BETWEEN -(y + 57.66623) / 0.83333 AND -(y + 29.3722978) / 0.6208634 THEN '5C'
           WHEN a IN (7, 8, 9, 10, 108, 109, 110) OR (a, s) IN ((107, 2), (107, 3), (130, 2))
                OR a = 130 AND s = 3 AND y <= 51.93333 THEN '5B'
           WHEN a IN (3, 4, 5, 103, 104) OR a = 1 AND s BETWEEN 2 AND 5 OR a = 101 AND s BETWEEN 4 AND 10
                OR a IN (102, 105) AND s = 1 THEN '5D'
           WHEN a = 142 OR a = 1 AND s = 1 OR a = 2 AND s BETWEEN 31 AND 100 OR a = 101 AND s IN (1, 2, 3)
                OR a = 130 AND s = 3 AND y > 51.93333 THEN '5E'
           ELSE '00' END AS region,
       coalesce(year(best_date), 9999)::INT AS year, count(*) AS n_rows, sum(kg) / 1000 AS tonnes
FROM (SELECT *, coalesce(mgmt_area, 0) AS a, coalesce(mgmt_subarea, 0) AS s, longitude AS x, latitude AS y
    FROM coded_catch)
WHERE species_code = '396'
GROUP BY 1, 2
