SELECT city_id, type_id, CAST(count(id) AS BIGINT) AS n_flats FROM flats GROUP BY city_id, type_id
