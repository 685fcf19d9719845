WITH counts AS (SELECT city_id, count(*) AS n FROM flats GROUP BY city_id)
SELECT city_id, CAST(n AS BIGINT) AS n_flats, CAST(dense_rank() OVER (ORDER BY n DESC) AS BIGINT) AS city_rank
FROM counts
