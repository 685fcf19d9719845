SELECT id, first_day_exposition, days_exposition,
       CAST(first_day_exposition AS TIMESTAMP)
           + to_microseconds(CAST(round(days_exposition * 86400000000) AS BIGINT)) AS removed_at
FROM (SELECT DISTINCT * FROM advertisement)
