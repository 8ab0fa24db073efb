-- Daily bottom-trawl catch rates by major area, averaged in windows of 270 days that step back by 10.
-- uses: fishing_event_records
WITH days AS (
    SELECT major, event_date, sum(catch_kg) / (sum(effort_min) / 60) AS cpue
    FROM fishing_event_records
    WHERE event_date IS NOT NULL AND gear_no = 1 AND effort_min BETWEEN 1 AND 1440
    GROUP BY ALL
), windows AS (
    SELECT major,
           max(event_date) - 10
               * unnest(range(ceil((max(event_date) - min(event_date) - 270) / 10)::INT))::INT AS window_end
    FROM days
    GROUP BY major
)
SELECT major, window_end, count(*)::INT AS n_days, max(event_date) AS last_day, avg(cpue) AS mean_cpue
FROM windows JOIN days USING (major)
WHERE event_date BETWEEN window_end - 269 AND window_end
GROUP BY ALL
