WITH
-- include: _listings
-- include: _limits
result AS (
    SELECT id, price_per_sqm FROM listings
    WHERE price_per_sqm < (SELECT cont_h FROM price_limits) AND price_per_sqm > (SELECT cont_l FROM price_limits)
)
SELECT * FROM result
