WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
groups AS (
    SELECT city_id, count(id) AS n, count(*) FILTER (WHERE days_exposition IS NULL) AS n_open,
           sum(CAST(price_per_sqm AS DECIMAL(28, 8))) AS sp, count(price_per_sqm) AS np,
           sum(CAST(total_area AS DECIMAL(28, 8))) AS sa, count(total_area) AS na
    FROM clean_cont GROUP BY city_id
)
SELECT g.city_id, c.city, CAST(g.n AS BIGINT) AS ads_amount, CAST(g.n_open AS BIGINT) AS open_amount,
       CAST(sign(g.sp) * ((2 * abs(CAST(g.sp * 100000000 AS HUGEINT)) + g.np * 100000000) // (2 * g.np * 100000000)) AS BIGINT) AS avg_price_per_sqm,
       CAST(sign(g.sa) * ((2 * abs(CAST(g.sa * 100000000 AS HUGEINT)) * 100 + g.na * 100000000) // (2 * g.na * 100000000)) AS DOUBLE) / 100 AS avg_total_area
FROM groups g LEFT JOIN city c ON c.city_id = g.city_id
