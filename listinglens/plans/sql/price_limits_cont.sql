WITH
-- include: _listings
-- include: _limits
result AS (SELECT cont_h AS price_per_sqm_limit_h, cont_l AS price_per_sqm_limit_l FROM price_limits)
SELECT * FROM result
