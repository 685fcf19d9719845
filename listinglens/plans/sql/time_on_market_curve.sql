-- Kaplan-Meier estimate of the share of listings still on the market, per region.
WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _observed
seen AS (
    SELECT region, days, count(days_exposition) AS removed, count(*) AS n FROM listed GROUP BY region, days
),
steps AS (
    SELECT region, days, removed, CAST(sum(n) OVER (PARTITION BY region ORDER BY days DESC) AS BIGINT) AS at_risk FROM seen
)
SELECT region, days, at_risk, CAST(removed AS BIGINT) AS removed,
       (SELECT product(1 - e.removed / e.at_risk) FROM steps e WHERE e.region = s.region AND e.days <= s.days) AS share_listed
FROM steps s WHERE removed > 0 ORDER BY region, days
