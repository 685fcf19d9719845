-- Time-on-market cells with totals, numbered in report order; NULL counts as greater than every label.
WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _segments
counts AS (
    SELECT region, ads_duration, count(*) AS ads_amount FROM segments GROUP BY region, ads_duration
    UNION ALL SELECT region, NULL, count(*) FROM segments GROUP BY region
    UNION ALL SELECT NULL, NULL, count(*) FROM segments HAVING count(*) > 0
)
SELECT row_number() OVER (ORDER BY region DESC NULLS FIRST, ads_duration ASC NULLS LAST) AS position, region, ads_duration, ads_amount
FROM counts ORDER BY position
