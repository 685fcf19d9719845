WITH
-- include: _listings
-- include: _limits
result AS (SELECT * FROM limits)
SELECT * FROM result
