WITH
labelled AS (SELECT CASE WHEN city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region, rooms FROM flats),
counts AS (SELECT region, rooms, count(*) AS n FROM labelled GROUP BY region, rooms)
SELECT region, rooms, CAST(n AS BIGINT) AS n_flats,
       CAST((200 * n + sum(n) OVER (PARTITION BY region)) // (2 * sum(n) OVER (PARTITION BY region)) AS DOUBLE) / 100 AS rooms_part
FROM counts
