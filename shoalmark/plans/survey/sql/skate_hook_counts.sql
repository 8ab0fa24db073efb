-- Hook counts per skate, for all hooks and for the first twenty.
WITH ranked AS (
    SELECT *, coalesce(hook.yield_code, -1) AS outcome,
           row_number() OVER (PARTITION BY set_id, hook.skate_no ORDER BY hook.hook_no, place) <= 20 AS is_leading
    FROM (SELECT set_id, bait_code, unnest(hooks) AS hook, generate_subscripts(hooks, 1) AS place
          FROM survey_sets WHERE gear_code = 5)
    WHERE hook.skate_no IS NOT NULL AND hook.hook_no IS NOT NULL
)
SELECT set_id, hook.skate_no, count(*)::INT AS n_hooks, count(*) FILTER (outcome <> 7)::INT AS n_observed,
       count(*) FILTER (outcome NOT IN (0, 7))::INT AS n_usable,
       count(*) FILTER (is_leading AND outcome NOT IN (0, 7))::INT AS usable_20,
       count(*) FILTER (is_leading AND outcome IN (2, 6))::INT AS baited_20,
       count(*) FILTER (is_leading AND hook.condition_code IN (1, 2, 3, 7))::INT AS damaged_20,
       coalesce(min(hook.bait_code), min(ranked.bait_code)) AS bait_code
FROM ranked
GROUP BY 1, 2
