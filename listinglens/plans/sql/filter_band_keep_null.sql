WITH
-- include: _listings
-- include: _limits
-- include: _rules
result AS (SELECT id, ceiling_height FROM flats ANTI JOIN (SELECT id FROM broken WHERE rule IN ('ceiling_height')) USING (id))
SELECT * FROM result
