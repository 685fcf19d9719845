WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
result AS (SELECT * FROM clean_cont)
SELECT * FROM result
