-- The vessels with five trips in each of three years, and those years as ranges.
WITH years AS (
    SELECT vessel_id, year(coalesce(trip_start, trip_end)) AS year, count(*) AS n
    FROM fishing_trips
    WHERE vessel_id IS NOT NULL AND coalesce(trip_start, trip_end) IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
), runs AS (
    SELECT vessel_id, min(year) AS first_year, count(*) AS n_years, sum(n) AS n,
           min(year) || CASE WHEN count(*) > 1 THEN '-' || max(year) ELSE '' END AS piece
    FROM (SELECT *, year - row_number() OVER (PARTITION BY vessel_id ORDER BY year) AS run FROM years)
    GROUP BY vessel_id, run
), vessels AS (
    SELECT vessel_id, sum(n_years)::INT AS n_years, sum(n)::BIGINT AS n_trips, list(piece ORDER BY first_year) AS pieces
    FROM runs
    GROUP BY vessel_id
)
SELECT vessel_id, n_years, n_trips,
       CASE WHEN len(pieces) <= 2 THEN array_to_string(pieces, ' and ')
            ELSE array_to_string(pieces[:-2], ', ') || ', and ' || pieces[-1] END AS year_ranges
FROM vessels
WHERE n_years >= 3
