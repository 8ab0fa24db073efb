-- Each fishery's grounds ranked by the mean catch rate of its successful events.
-- uses: fishing_event_records
SELECT *, row_number() OVER (PARTITION BY fid ORDER BY round(mean_cpue, 6) DESC, major, minor, locality)::INT AS rank
FROM (
    SELECT fid, major, minor, locality, count(*) AS n_events, sum(catch_kg) / 1000 AS tonnes,
           avg(60 * catch_kg / effort_min) AS mean_cpue
    FROM fishing_event_records
    WHERE catch_kg > 0 AND effort_min BETWEEN 1 AND 1440
    GROUP BY ALL
    HAVING count(*) >= 3
)
