WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
result AS (
    SELECT CAST(p.m AS INTEGER) AS month_number_expos, mn.label AS exposition_month,
           CAST(p.n AS BIGINT) AS expos_ads_amount, p.avg_price AS expos_avg_price_per_sqm,
           p.avg_area AS expos_avg_total_area
    FROM pub_profile p LEFT JOIN month_names mn ON mn.m = p.m
)
SELECT * FROM result
