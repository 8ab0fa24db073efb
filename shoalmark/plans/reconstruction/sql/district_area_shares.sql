-- Each major area's share of its district's landings in 1951 and 1952.
-- uses: weighed_slips
SELECT *, kg / sum(kg) OVER (PARTITION BY district) AS share
FROM (
    SELECT CASE WHEN area_code IN (28, 29) THEN 'D1' WHEN area_code BETWEEN 1 AND 10 OR area_code = 30 THEN 'D2'
                WHEN area_code BETWEEN 11 AND 27 THEN 'D3' ELSE 'D0' END AS district, major, sum(kg) AS kg
    FROM weighed_slips
    WHERE slip_year IN (1951, 1952)
    GROUP BY ALL
)
