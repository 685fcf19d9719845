-- Advertisement copies count once; every flat keeps one row, with its
-- advertisement where one exists and the unit price (NULL for zero area).
ads AS (
    SELECT DISTINCT * FROM advertisement
),
listings AS (
    SELECT f.id, f.city_id, f.type_id, f.total_area, f.rooms, f.ceiling_height, f.floors_total, f.floor,
           f.balcony, a.first_day_exposition, a.days_exposition, a.last_price,
           a.last_price / NULLIF(f.total_area, 0) AS price_per_sqm
    FROM flats f
    LEFT JOIN ads a ON a.id = f.id
),
