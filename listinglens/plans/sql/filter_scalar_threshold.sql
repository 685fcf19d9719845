WITH
-- include: _listings
-- include: _limits
result AS (SELECT id, total_area FROM flats WHERE total_area < (SELECT total_area_limit FROM limits))
SELECT * FROM result
