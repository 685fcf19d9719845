SELECT id, first_day_exposition, days_exposition
FROM (SELECT DISTINCT * FROM advertisement)
WHERE year(first_day_exposition) IN (2015, 2016, 2017, 2018)
