WITH
-- include: _listings
result AS (SELECT id, price_per_sqm FROM listings)
SELECT * FROM result
