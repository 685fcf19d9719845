-- Region and duration bucket of each cleaned listing of the interpolated trim.
segments AS (
    SELECT *,
        CASE WHEN city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region,
        CASE WHEN days_exposition <= 30 THEN '1-до месяца'
             WHEN days_exposition <= 90 THEN '2-до трех месяцев'
             WHEN days_exposition <= 180 THEN '3-до полугода'
             WHEN days_exposition > 180 THEN '4-более полугода'
             ELSE '5-не снято' END AS ads_duration
    FROM clean_cont
),
