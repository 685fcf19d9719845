SELECT CAST(year(first_day_exposition) AS INTEGER) AS pub_year,
       CAST(count(*) AS BIGINT) AS ads_amount,
       min(first_day_exposition) AS first_day,
       max(first_day_exposition) AS last_day,
       CAST(count(*) FILTER (WHERE days_exposition IS NULL) AS BIGINT) AS open_amount
FROM (SELECT DISTINCT * FROM advertisement)
WHERE first_day_exposition IS NOT NULL
GROUP BY year(first_day_exposition)
