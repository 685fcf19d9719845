WITH
ads AS (SELECT DISTINCT * FROM advertisement)
SELECT f.*, a.first_day_exposition, a.days_exposition, a.last_price
FROM flats f LEFT JOIN ads a ON a.id = f.id
