WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
result AS (
    SELECT mn.label AS exposition_month,
           CAST(p.n AS BIGINT) AS expos_ads_amount, p.avg_price AS expos_avg_price_per_sqm, p.avg_area AS expos_avg_total_area,
           CAST(s.n AS BIGINT) AS sale_ads_amount, s.avg_price AS sale_avg_price_per_sqm, s.avg_area AS sale_avg_total_area
    FROM pub_profile p
    JOIN sale_profile s ON s.m = p.m
    JOIN month_names mn ON mn.m = p.m
)
SELECT * FROM result
