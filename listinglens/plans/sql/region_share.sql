WITH
-- include: _listings
-- include: _limits
-- include: _trims
-- include: _clean
-- include: _segments
counts AS (SELECT region, count(id) AS n FROM segments GROUP BY region)
SELECT region, CAST(n AS BIGINT) AS ads_amount,
       CAST((200 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS ads_part
FROM counts
