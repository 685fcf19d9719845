-- Open listings against the discrete median price of removed listings with the same locality and room count.
WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
peers AS (
    SELECT city_id, rooms, price_per_sqm,
           row_number() OVER (PARTITION BY city_id, rooms ORDER BY price_per_sqm) AS place,
           count(*) OVER (PARTITION BY city_id, rooms) AS n
    FROM clean_cont WHERE days_exposition IS NOT NULL
),
medians AS (SELECT * FROM peers WHERE place = (n + 1) // 2)
SELECT o.id, o.city_id, o.rooms, o.price_per_sqm, coalesce(m.n, 0) AS n_peers,
       m.price_per_sqm AS peer_price, o.price_per_sqm / m.price_per_sqm AS price_ratio
FROM clean_cont o
LEFT JOIN medians m ON m.city_id IS NOT DISTINCT FROM o.city_id AND m.rooms IS NOT DISTINCT FROM o.rooms
WHERE o.days_exposition IS NULL
