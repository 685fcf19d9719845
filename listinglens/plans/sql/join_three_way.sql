WITH
-- include: _listings
prices AS (SELECT id, price_per_sqm FROM listings)
SELECT f.id, f.city_id, f.type_id, f.total_area, f.rooms, f.ceiling_height, f.floors_total, f.floor, f.balcony,
       a.first_day_exposition, a.days_exposition, a.last_price, p.price_per_sqm
FROM flats f
JOIN ads a USING (id)
JOIN prices p USING (id)
