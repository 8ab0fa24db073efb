-- Arithmetic, geometric and harmonic mean catch rates of bottom tows by major area and year.
-- uses: fishing_event_records
WITH rates AS (
    SELECT major, year(event_date)::INT AS year, catch_kg / (effort_min / 60) AS rate,
           CASE WHEN catch_kg > 0 THEN catch_kg / (effort_min / 60) END AS positive
    FROM fishing_event_records
    WHERE event_date IS NOT NULL AND gear_no = 1 AND effort_min BETWEEN 1 AND 1440
), means AS (
    SELECT major, year, count(*) AS n, count(positive) AS n_positive, avg(rate) AS arithmetic,
           coalesce(exp(avg(ln(positive))), 0) AS geometric, coalesce(1 / avg(1 / positive), 0) AS harmonic,
           pow(avg(1 / positive), -2) * sqrt(var_samp(1 / positive) / count(positive)) AS harmonic_se
    FROM rates
    GROUP BY ALL
)
SELECT *, (geometric - min(geometric) OVER area)
    / nullif(max(geometric) OVER area - min(geometric) OVER area, 0) AS scaled
FROM means
WINDOW area AS (PARTITION BY major)
