-- Days that each cleaned listing was observed; open ones until the last publication of the export.
listed AS (
    SELECT *, CASE WHEN city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region,
           coalesce(days_exposition, date_diff('day', first_day_exposition, (SELECT max(first_day_exposition) FROM advertisement))) AS days
    FROM clean_cont
),
