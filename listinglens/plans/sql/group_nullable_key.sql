WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _months
-- include: _season
result AS (SELECT CAST(sale_m AS INTEGER) AS month_number_sale, CAST(count(id) AS BIGINT) AS sale_ads_amount
           FROM season_rows GROUP BY sale_m)
SELECT * FROM result
