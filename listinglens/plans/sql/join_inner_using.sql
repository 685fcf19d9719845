WITH
ads AS (SELECT DISTINCT * FROM advertisement)
SELECT f.id, f.city_id, f.type_id, f.total_area, a.first_day_exposition, a.days_exposition, a.last_price
FROM flats f JOIN ads a ON a.id = f.id
