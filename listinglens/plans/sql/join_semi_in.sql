WITH
-- include: _listings
-- include: _limits
-- include: _trims
result AS (
    SELECT id, city_id, type_id, total_area, first_day_exposition, days_exposition, last_price
    FROM listings WHERE id IN (SELECT id FROM trim_cont)
)
SELECT * FROM result
