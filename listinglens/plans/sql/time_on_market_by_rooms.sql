-- Listings, shares, exact means and lower medians per region, room count and duration bucket.
WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _segments
cells AS (
    SELECT region, rooms, ads_duration, count(id) AS n,
           sum(CAST(price_per_sqm AS DECIMAL(28, 8))) AS sp, sum(CAST(total_area AS DECIMAL(28, 8))) AS sa,
           quantile_disc(floor, 0.5) AS m_floor, quantile_disc(floors_total, 0.5) AS m_total_floor, quantile_disc(balcony, 0.5) AS m_balcony
    FROM segments GROUP BY region, rooms, ads_duration
)
SELECT region, rooms, ads_duration, CAST(n AS BIGINT) AS ads_amount,
       CAST((200 * n + sum(n) OVER (PARTITION BY region, rooms)) // (2 * sum(n) OVER (PARTITION BY region, rooms)) AS DOUBLE) / 100 AS ads_part,
       CAST((2 * CAST(sp * 100000000 AS HUGEINT) + n * 100000000) // (2 * n * 100000000) AS BIGINT) AS avg_price_per_sqm,
       CAST((2 * CAST(sa * 100000000 AS HUGEINT) * 100 + n * 100000000) // (2 * n * 100000000) AS DOUBLE) / 100 AS avg_total_area,
       CAST(m_floor AS INTEGER) AS mediana_floor, CAST(m_total_floor AS INTEGER) AS mediana_total_floor, CAST(m_balcony AS INTEGER) AS mediana_balcony
FROM cells
