WITH
groups AS (SELECT city_id, count(*) AS n_flats FROM flats GROUP BY city_id),
vals AS (
    SELECT city_id, 'rooms' AS col, rooms AS v FROM flats WHERE rooms IS NOT NULL
    UNION ALL SELECT city_id, 'floor', floor FROM flats WHERE floor IS NOT NULL
    UNION ALL SELECT city_id, 'floors_total', floors_total FROM flats WHERE floors_total IS NOT NULL
    UNION ALL SELECT city_id, 'balcony', balcony FROM flats WHERE balcony IS NOT NULL
),
ranked AS (
    SELECT city_id, col, v,
           row_number() OVER (PARTITION BY city_id, col ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY city_id, col) AS n
    FROM vals
),
medians AS (
    SELECT city_id,
           max(CASE WHEN col = 'rooms' THEN v END) AS m_rooms,
           max(CASE WHEN col = 'floor' THEN v END) AS m_floor,
           max(CASE WHEN col = 'floors_total' THEN v END) AS m_floors_total,
           max(CASE WHEN col = 'balcony' THEN v END) AS m_balcony
    FROM ranked WHERE rn = ceil(CAST(0.5 AS DOUBLE) * n)
    GROUP BY city_id
)
SELECT g.city_id, CAST(g.n_flats AS BIGINT) AS n_flats,
       CAST(m.m_rooms AS INTEGER) AS median_rooms, CAST(m.m_floor AS INTEGER) AS median_floor,
       CAST(m.m_floors_total AS INTEGER) AS median_floors_total, CAST(m.m_balcony AS INTEGER) AS median_balcony
FROM groups g LEFT JOIN medians m ON m.city_id IS NOT DISTINCT FROM g.city_id
