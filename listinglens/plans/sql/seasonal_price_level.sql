-- Unit price per month against the mean of its side and against listings with the same side, locality, rooms and year.
WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
dated AS (
    SELECT 'publication' AS side, CAST(first_day_exposition AS TIMESTAMP) AS moment, city_id, rooms, price_per_sqm FROM clean_disc
    UNION ALL
    SELECT 'removal', CAST(first_day_exposition AS TIMESTAMP) + to_microseconds(CAST(round(days_exposition * 86400000000) AS BIGINT)), city_id, rooms, price_per_sqm
    FROM clean_disc WHERE days_exposition IS NOT NULL
),
levels AS (
    SELECT side, month(moment) AS m, price_per_sqm, avg(price_per_sqm) OVER (PARTITION BY side) AS side_price,
           price_per_sqm / avg(price_per_sqm) OVER (PARTITION BY side, city_id, rooms, year(moment)) AS like_level
    FROM dated
)
SELECT side, label AS month, count(*) AS ads_amount, avg(price_per_sqm) / any_value(side_price) AS raw_level, avg(like_level) AS like_level
FROM levels JOIN month_names USING (m) GROUP BY side, m, label ORDER BY side, m
