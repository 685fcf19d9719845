WITH
-- include: _listings
-- include: _limits
-- include: _trims
result AS (SELECT id FROM trim_cont)
SELECT * FROM result
