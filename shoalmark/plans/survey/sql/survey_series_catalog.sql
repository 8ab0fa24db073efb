-- Each series named by the words that its surveys share, with its span of years.
WITH surveys AS (
    SELECT survey_id, CASE WHEN series_code = 0 THEN 1000 + survey_id ELSE series_code END AS series,
           coalesce(survey_desc, '') AS text, [word FOR word IN string_split(text, ' ') IF word <> ''] AS words
    FROM survey_strata
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY stratum_id) = 1
), gathered AS (
    SELECT series, count(*)::INT AS n_surveys, min(text) AS text, list(words ORDER BY survey_id) AS texts FROM surveys
    GROUP BY series
), parts AS (
    SELECT *, [word FOR word IN flatten(texts) IF regexp_full_match(word, '(19|20)[0-9]{2}|2100')] AS years
    FROM gathered
)
SELECT series, n_surveys,
       CASE WHEN n_surveys = 1 THEN text ELSE trim(concat(
           array_to_string(list_filter(texts[1], lambda word, place:
               list_position(texts[1], word) = place AND NOT list_contains(years, word)
               AND len(list_filter(texts, lambda other: list_contains(other, word))) = n_surveys), ' '),
           ' (' || list_min(years) || '-' || list_max(years) || ')'), ' ')
       END AS description
FROM parts
