-- How fast the listings of every price, size and room segment leave the market, against the next wider segments.
WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
ranked AS (
    SELECT CASE WHEN city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region,
           price_per_sqm, total_area, coalesce(CAST(rooms AS VARCHAR), 'unknown') AS rooms, days_exposition
    FROM clean_cont
),
places AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS n,
           rank() OVER (PARTITION BY region ORDER BY price_per_sqm) AS price_place, rank() OVER (PARTITION BY region ORDER BY total_area) AS area_place
    FROM ranked
),
-- A value is in the first quarter whose end it starts before, as equal values share their first place.
tiers AS (
    SELECT region, rooms, days_exposition,
           CASE WHEN price_place <= ceil(n / 4) THEN '1' WHEN price_place <= ceil(n / 2) THEN '2' WHEN price_place <= ceil(3 * n / 4) THEN '3' ELSE '4' END AS price_tier,
           CASE WHEN area_place <= ceil(n / 4) THEN '1' WHEN area_place <= ceil(n / 2) THEN '2' WHEN area_place <= ceil(3 * n / 4) THEN '3' ELSE '4' END AS area_tier
    FROM places
),
segments AS (
    SELECT region, coalesce(price_tier, 'any') AS price_tier, coalesce(area_tier, 'any') AS area_tier, coalesce(rooms, 'any') AS rooms,
           count(*) AS ads_amount, count(*) FILTER (WHERE days_exposition <= 90) AS fast_amount
    FROM tiers GROUP BY region, CUBE (price_tier, area_tier, rooms)
)
SELECT s.region, s.price_tier, s.area_tier, s.rooms, s.ads_amount, s.fast_amount, s.fast_amount / s.ads_amount AS fast_part,
       (SELECT bool_and(s.fast_amount * w.ads_amount > w.fast_amount * s.ads_amount) FROM segments w
        WHERE w.region = s.region
          AND ((w.price_tier = 'any' AND s.price_tier <> 'any' AND w.area_tier = s.area_tier AND w.rooms = s.rooms)
            OR (w.area_tier = 'any' AND s.area_tier <> 'any' AND w.price_tier = s.price_tier AND w.rooms = s.rooms)
            OR (w.rooms = 'any' AND s.rooms <> 'any' AND w.price_tier = s.price_tier AND w.area_tier = s.area_tier))) AS beats_wider
FROM segments s
