WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
result AS (
    SELECT mn.label AS sale_month, CAST(s.n AS BIGINT) AS sale_ads_amount,
           s.avg_price AS sale_avg_price_per_sqm, s.avg_area AS sale_avg_total_area
    FROM sale_profile s LEFT JOIN month_names mn ON mn.m = s.m
)
SELECT * FROM result
