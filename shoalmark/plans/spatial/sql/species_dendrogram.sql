-- Complete linkage of each region's regular species, on Canberra distances over the full table of shares.
WITH RECURSIVE landings AS (
    SELECT CASE WHEN major_code IN ('03', '04') THEN '3CD' WHEN major_code IN ('05', '06') THEN '5AB'
                WHEN major_code IN ('07', '08') THEN '5CD' WHEN major_code = '09' THEN '5E' END AS region,
           database_name, trip_id, species_code, sum(landed_kg) AS kg
    FROM merged_catch
    WHERE species_code IS NOT NULL AND landed_kg > 0 AND major_code IN ('03', '04', '05', '06', '07', '08', '09')
    GROUP BY ALL
), offloads AS (
    SELECT region, database_name, trip_id, sum(kg) AS all_kg, count(*) OVER (PARTITION BY region) AS n_offloads
    FROM landings
    GROUP BY region, database_name, trip_id
), regulars AS (
    SELECT region, species_code FROM landings JOIN offloads USING (region, database_name, trip_id)
    GROUP BY ALL
    HAVING 20 * count(*) >= max(n_offloads)
), shares AS (
    SELECT region, database_name, trip_id, n_offloads, species_code, coalesce(kg / all_kg, 0) AS part
    FROM offloads JOIN regulars USING (region) LEFT JOIN landings USING (region, database_name, trip_id, species_code)
), apart AS (
    SELECT region, 1 AS step, [a.species_code, b.species_code] AS members,
           round(n_offloads * avg(abs(a.part - b.part) / (a.part + b.part)), 6) AS distance,
           a.species_code AS left_code, b.species_code AS right_code
    FROM shares AS a JOIN shares AS b USING (region, database_name, trip_id, n_offloads)
    WHERE a.species_code < b.species_code AND a.part + b.part > 0
    GROUP BY region, n_offloads, a.species_code, b.species_code
    UNION ALL
    SELECT region, step + 1, members, distance, least(one, other), greatest(one, other)
    FROM (
        SELECT *, if(left_code = best.r, best.l, left_code) AS one, if(right_code = best.r, best.l, right_code) AS other
        FROM (
            SELECT *, min({h: height, l: left_code, r: right_code}) OVER (PARTITION BY region) AS best
            FROM (SELECT *, max(distance) OVER (PARTITION BY region, left_code, right_code) AS height FROM apart)
        )
    )
    WHERE one <> other
)
SELECT region, step, left_code, right_code, max(distance) AS height,
       list_unique(flatten(list(members)))::INT AS n_species
FROM apart
GROUP BY region, step, left_code, right_code
QUALIFY row_number() OVER (PARTITION BY region, step ORDER BY max(distance), left_code, right_code) = 1
