WITH
-- include: _listings
-- include: _limits
-- include: _rules
result AS (SELECT id, rooms, balcony FROM flats ANTI JOIN (SELECT id FROM broken WHERE rule IN ('rooms', 'balcony')) USING (id))
SELECT * FROM result
