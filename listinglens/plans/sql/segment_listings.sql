WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _segments
result AS (SELECT id, region, ads_duration FROM segments)
SELECT * FROM result
