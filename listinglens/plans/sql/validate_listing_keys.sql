WITH
flat_rows AS (SELECT id, count(*) AS n_rows FROM flats GROUP BY id),
flat_distinct AS (SELECT id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM flats) GROUP BY id),
ad_rows AS (SELECT id, count(*) AS n_rows FROM advertisement GROUP BY id),
ad_distinct AS (SELECT id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM advertisement) GROUP BY id),
per_table AS (
    SELECT 'flats' AS table_name, r.id, r.n_rows, d.n_distinct
    FROM flat_rows r JOIN flat_distinct d ON r.id IS NOT DISTINCT FROM d.id
    UNION ALL
    SELECT 'advertisement', r.id, r.n_rows, d.n_distinct
    FROM ad_rows r JOIN ad_distinct d ON r.id IS NOT DISTINCT FROM d.id
),
problems AS (
    SELECT table_name, 'null_id' AS problem, id, n_rows FROM per_table WHERE id IS NULL
    UNION ALL
    SELECT table_name, 'repeated_id', id, n_rows FROM per_table WHERE id IS NOT NULL AND n_rows > 1 AND n_distinct = 1
    UNION ALL
    SELECT table_name, 'conflicting_id', id, n_rows FROM per_table WHERE id IS NOT NULL AND n_distinct > 1
    UNION ALL
    SELECT 'flats', 'no_advertisement', f.id, f.n_rows FROM flat_rows f
    WHERE f.id IS NOT NULL AND f.id NOT IN (SELECT id FROM ad_rows WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'advertisement', 'no_flat', a.id, a.n_rows FROM ad_rows a
    WHERE a.id IS NOT NULL AND a.id NOT IN (SELECT id FROM flat_rows WHERE id IS NOT NULL)
)
SELECT table_name, problem, CAST(id AS BIGINT) AS id, CAST(n_rows AS BIGINT) AS n_rows FROM problems
