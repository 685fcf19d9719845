WITH
-- include: _listings
-- include: _limits
-- include: _trims
result AS (
    SELECT id, 'cont' AS kept_by, price_per_sqm FROM listings
    WHERE id IN (SELECT id FROM trim_cont) AND id NOT IN (SELECT id FROM trim_disc)
    UNION ALL
    SELECT id, 'disc', price_per_sqm FROM listings
    WHERE id IN (SELECT id FROM trim_disc) AND id NOT IN (SELECT id FROM trim_cont)
)
SELECT * FROM result
