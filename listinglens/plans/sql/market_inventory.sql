-- Publications and removals per month of all advertised city flats, on a calendar without gaps.
WITH
-- include: _listings
moves AS (
    SELECT CASE WHEN city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region,
           CAST(date_trunc('month', first_day_exposition) AS DATE) AS published_in,
           CAST(date_trunc('month', CAST(first_day_exposition AS TIMESTAMP)
                + to_microseconds(CAST(round(greatest(days_exposition, 0) * 86400000000) AS BIGINT))) AS DATE) AS removed_in,
           days_exposition
    FROM listings WHERE type_id = 'F8EM' AND first_day_exposition IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series((SELECT min(published_in) FROM moves), (SELECT max(published_in) FROM moves), INTERVAL 1 MONTH)) AS DATE) AS month
),
cells AS (
    SELECT r.region, c.month,
           (SELECT count(*) FROM moves m WHERE m.region = r.region AND m.published_in = c.month) AS published,
           (SELECT count(*) FROM moves m WHERE m.region = r.region AND m.days_exposition IS NOT NULL AND m.removed_in = c.month) AS removed
    FROM (SELECT DISTINCT region FROM moves) r CROSS JOIN calendar c
)
SELECT region, month, published, removed,
       CAST(sum(published - removed) OVER (PARTITION BY region ORDER BY month) AS BIGINT) AS open_at_end
FROM cells ORDER BY region, month
