WITH
-- include: _months
ads AS (
    SELECT id, month(first_day_exposition) AS pub_m,
           month(CAST(first_day_exposition AS TIMESTAMP)
                 + to_microseconds(CAST(round(days_exposition * 86400000000) AS BIGINT))) AS sale_m
    FROM (SELECT DISTINCT * FROM advertisement)
)
SELECT a.id, p.label AS exposition_month, s.label AS sale_month
FROM ads a
LEFT JOIN month_names p ON p.m = a.pub_m
LEFT JOIN month_names s ON s.m = a.sale_m
