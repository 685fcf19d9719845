WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
-- include: _seasonality
long_form AS (
    SELECT 'expos_avg_price_per_sqm' AS measure, exposition_month AS month, CAST(expos_avg_price_per_sqm AS DOUBLE) AS value FROM season_report
    UNION ALL SELECT 'expos_avg_total_area', exposition_month, CAST(expos_avg_total_area AS DOUBLE) FROM season_report
    UNION ALL SELECT 'sale_avg_price_per_sqm', exposition_month, CAST(sale_avg_price_per_sqm AS DOUBLE) FROM season_report
    UNION ALL SELECT 'sale_avg_total_area', exposition_month, CAST(sale_avg_total_area AS DOUBLE) FROM season_report
),
marked AS (
    SELECT *, max(value) OVER (PARTITION BY measure) AS hi, min(value) OVER (PARTITION BY measure) AS lo FROM long_form
)
SELECT measure, 'max' AS kind, month, value FROM marked WHERE value = hi
UNION ALL
SELECT measure, 'min', month, value FROM marked WHERE value = lo
