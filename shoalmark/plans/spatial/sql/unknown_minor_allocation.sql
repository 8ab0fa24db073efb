-- The stock of each successful inshore event, those of unknown minor area being dealt out by quota.
-- uses: fishing_event_records
WITH inshore AS (
    SELECT *, year(event_date) AS year, minor IN (0, 99) AS allocated
    FROM fishing_event_records
    WHERE major = 1 AND event_date IS NOT NULL AND catch_kg > 0
), quotas AS (
    SELECT year,
           coalesce(round_even(sum(catch_kg) FILTER (minor = 12) * count(*) FILTER (allocated)
                               / sum(catch_kg) FILTER (NOT allocated), 0), 0) AS northern,
           coalesce(round_even(sum(catch_kg) FILTER (minor = 20) * count(*) FILTER (allocated)
                               / sum(catch_kg) FILTER (NOT allocated), 0), 0) AS southern
    FROM inshore
    GROUP BY year
)
SELECT database_name, trip_id, event_id,
       CASE WHEN minor = 12 OR allocated AND turn <= northern THEN '5AB'
            WHEN minor = 20 OR allocated AND turn <= northern + southern THEN '3CD' ELSE '4B' END AS stock,
       allocated
FROM (SELECT *, row_number() OVER (PARTITION BY year, allocated ORDER BY event_date, database_name, trip_id, event_id)
    AS turn
      FROM inshore)
JOIN quotas USING (year)
