WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
-- include: _seasonality
sides AS (
    SELECT 'publication' AS side, exposition_month AS month, expos_ads_amount AS ads_amount,
           exposition_part AS ads_part, exposition_rank AS month_rank FROM season_report
    UNION ALL
    SELECT 'removal', exposition_month, sale_ads_amount, sale_part, sale_rank FROM season_report
)
SELECT * FROM sides WHERE month_rank <= 2
