WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
year_rows AS (
    SELECT 'publication' AS side, id, price_per_sqm, total_area,
           year(first_day_exposition) AS y, month(first_day_exposition) AS m
    FROM clean_disc
    UNION ALL
    SELECT 'removal', id, price_per_sqm, total_area, year(t), month(t)
    FROM (
        SELECT *, CAST(first_day_exposition AS TIMESTAMP)
                  + to_microseconds(CAST(round(days_exposition * 86400000000) AS BIGINT)) AS t
        FROM clean_disc
    )
    WHERE t IS NOT NULL
),
year_stats AS (
    SELECT side, y, m, count(id) AS n,
           sum(CAST(price_per_sqm AS DECIMAL(28, 8))) AS sp, count(price_per_sqm) AS np,
           sum(CAST(total_area AS DECIMAL(28, 8))) AS sa, count(total_area) AS na
    FROM year_rows GROUP BY side, y, m
)
SELECT s.side, CAST(s.y AS INTEGER) AS year, CAST(s.m AS INTEGER) AS month_number, mn.label AS month,
       CAST(s.n AS BIGINT) AS ads_amount,
       CAST((200 * s.n + sum(s.n) OVER (PARTITION BY s.side, s.y)) // (2 * sum(s.n) OVER (PARTITION BY s.side, s.y)) AS DOUBLE) / 100 AS ads_part,
       CAST(sign(s.sp) * ((2 * abs(CAST(s.sp * 100000000 AS HUGEINT)) + s.np * 100000000) // (2 * s.np * 100000000)) AS BIGINT) AS avg_price_per_sqm,
       CAST(sign(s.sa) * ((2 * abs(CAST(s.sa * 100000000 AS HUGEINT)) * 100 + s.na * 100000000) // (2 * s.na * 100000000)) AS DOUBLE) / 100 AS avg_total_area
FROM year_stats s JOIN month_names mn ON mn.m = s.m
ORDER BY s.side, s.y, s.m
