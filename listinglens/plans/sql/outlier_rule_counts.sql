WITH
-- include: _listings
-- include: _limits
-- include: _rules
named AS (SELECT replace(rule, 'price_cont', 'price_per_sqm') AS rule, id FROM broken WHERE rule <> 'price_disc'),
failed AS (SELECT rule, id FROM named UNION SELECT 'any', id FROM named)
SELECT rule, count(id) AS n_failed, (SELECT count(*) FROM listings) AS n_flats
FROM (VALUES ('total_area'), ('rooms'), ('balcony'), ('ceiling_height'), ('price_per_sqm'), ('any')) AS rules(rule)
LEFT JOIN failed USING (rule)
GROUP BY rule
