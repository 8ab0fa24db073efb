-- The species' tonnes in every month, area and fishery, with fishing-year totals.
-- uses: coded_catch
WITH cells AS (
    SELECT major_code, fid, date_trunc('month', best_date)::DATE AS month, sum(kg) / 1000 AS tonnes
    FROM coded_catch
    WHERE species_code = '396' AND best_date IS NOT NULL AND fid BETWEEN 1 AND 5
      AND major_code IN ('01', '03', '04', '05', '06', '07', '08', '09')
    GROUP BY ALL
), grid AS (
    SELECT *
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM cells),
         (SELECT unnest(['01', '03', '04', '05', '06', '07', '08', '09']) AS major_code),
         (SELECT unnest([1, 2, 3, 4, 5]) AS fid)
)
SELECT major_code, fid, strftime(month, '%Y-%m') AS year_month, year(month - INTERVAL 3 MONTH)::INT AS fishing_year,
       coalesce(tonnes, 0) AS tonnes,
       sum(coalesce(tonnes, 0)) OVER (PARTITION BY major_code, fid, year(month - INTERVAL 3 MONTH))
           AS fishing_year_tonnes
FROM grid LEFT JOIN cells USING (major_code, fid, month)
