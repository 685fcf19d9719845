WITH
counts AS (
    SELECT month(first_day_exposition) AS month_number, count(*) AS n
    FROM (SELECT DISTINCT * FROM advertisement)
    WHERE first_day_exposition IS NOT NULL
    GROUP BY month(first_day_exposition)
)
SELECT CAST(month_number AS INTEGER) AS month_number, CAST(n AS BIGINT) AS ads_amount,
       CAST((200 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS ads_part
FROM counts
