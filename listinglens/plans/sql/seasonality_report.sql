WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
-- include: _seasonality
result AS (SELECT * FROM season_report)
SELECT exposition_month, expos_ads_amount, exposition_part, exposition_rank, sale_ads_amount, sale_part, sale_rank,
       expos_avg_price_per_sqm, expos_avg_total_area, sale_avg_price_per_sqm, sale_avg_total_area
FROM result ORDER BY m
