WITH
-- include: _listings
-- include: _limits
-- include: _trims
counts AS (
    SELECT l.type_id, count(l.id) AS n
    FROM listings l
    WHERE l.id IN (SELECT id FROM trim_cont)
      AND year(l.first_day_exposition) IN (2015, 2016, 2017, 2018)
    GROUP BY l.type_id
)
SELECT c.type_id, t.type, CAST(c.n AS BIGINT) AS ads_amount,
       CAST((200 * c.n + sum(c.n) OVER ()) // (2 * sum(c.n) OVER ()) AS DOUBLE) / 100 AS ads_part
FROM counts c LEFT JOIN settlement_type t ON t.type_id = c.type_id
