WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _segments
groups AS (
    SELECT region, ads_duration, year(first_day_exposition) AS pub_year, rooms, count(id) AS n,
           sum(CAST(price_per_sqm AS DECIMAL(28, 8))) AS sp, count(price_per_sqm) AS np,
           sum(CAST(total_area AS DECIMAL(28, 8))) AS sa, count(total_area) AS na
    FROM segments GROUP BY region, ads_duration, year(first_day_exposition), rooms
)
SELECT region, ads_duration, CAST(pub_year AS INTEGER) AS pub_year, rooms, CAST(n AS BIGINT) AS ads_amount,
       CAST(sign(sp) * ((2 * abs(CAST(sp * 100000000 AS HUGEINT)) + np * 100000000) // (2 * np * 100000000)) AS BIGINT) AS avg_price_per_sqm,
       CAST(sign(sa) * ((2 * abs(CAST(sa * 100000000 AS HUGEINT)) * 100 + na * 100000000) // (2 * na * 100000000)) AS DOUBLE) / 100 AS avg_total_area
FROM groups
