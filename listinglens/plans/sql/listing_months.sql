WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
result AS (
    SELECT r.id, CAST(r.pub_m AS INTEGER) AS month_number_expos, p.label AS exposition_month,
           s.label AS sale_month, r.price_per_sqm, r.total_area
    FROM season_rows r
    LEFT JOIN month_names p ON p.m = r.pub_m
    LEFT JOIN month_names s ON s.m = r.sale_m
)
SELECT * FROM result
