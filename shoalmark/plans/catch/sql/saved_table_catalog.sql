-- The published tables and views with their sizes, under each listing that keeps them.
-- uses: fishing_event_records
WITH entries(table_name, table_type, n_columns, n_rows) AS (
    SELECT 'catch_events', 'TABLE', 15, count(*) FROM fishing_event_records
    UNION ALL SELECT 'catch_positive', 'VIEW', 15, count(*) FROM fishing_event_records WHERE catch_kg > 0
    UNION ALL SELECT 'bio_samples', 'TABLE', (SELECT count(*) FROM (DESCRIBE bio_samples)), count(*) FROM bio_samples
    UNION ALL SELECT 'bio_fish', 'TABLE', (SELECT count(*) FROM (DESCRIBE specimens)), count(*) FROM specimens
    UNION ALL SELECT 'bio_aged', 'VIEW', 3, count(*) FROM specimens JOIN bio_samples USING (sample_id) WHERE age > 0
), listings(listing, wanted_type, pattern) AS (
    VALUES ('all', '%', ''), ('tables', 'TABLE', ''), ('views', 'VIEW', ''),
           ('bio_tables', 'TABLE', '^bio_'), ('survey', '%', 'survey')
)
SELECT listing, table_name, table_type, n_columns::INT AS n_columns, n_rows
FROM listings JOIN entries ON table_type LIKE wanted_type AND regexp_matches(table_name, pattern)
