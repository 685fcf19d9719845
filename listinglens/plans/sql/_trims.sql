-- include: _rules
trim_cont AS (SELECT id FROM flats ANTI JOIN (SELECT id FROM broken WHERE rule <> 'price_disc') USING (id)),
trim_disc AS (SELECT id FROM flats ANTI JOIN (SELECT id FROM broken WHERE rule <> 'price_cont') USING (id)),
