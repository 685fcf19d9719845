WITH
-- include: _listings
-- include: _limits
result AS (SELECT disc_h AS price_per_sqm_limit_h, disc_l AS price_per_sqm_limit_l FROM price_limits)
SELECT * FROM result
