-- Time-on-market report rows: per region and bucket, count, share of the
-- region, exact means rounded half away from zero, and lower medians.
tom_groups AS (
    SELECT region, ads_duration, count(id) AS n,
           sum(CAST(price_per_sqm AS DECIMAL(28, 8))) AS sp, count(price_per_sqm) AS np,
           sum(CAST(total_area AS DECIMAL(28, 8))) AS sa, count(total_area) AS na
    FROM segments GROUP BY region, ads_duration
),
tom_values AS (
    SELECT region, ads_duration, 'rooms' AS col, rooms AS v FROM segments WHERE rooms IS NOT NULL
    UNION ALL SELECT region, ads_duration, 'floor', floor FROM segments WHERE floor IS NOT NULL
    UNION ALL SELECT region, ads_duration, 'floors_total', floors_total FROM segments WHERE floors_total IS NOT NULL
    UNION ALL SELECT region, ads_duration, 'balcony', balcony FROM segments WHERE balcony IS NOT NULL
),
tom_ranked AS (
    SELECT region, ads_duration, col, v,
           row_number() OVER (PARTITION BY region, ads_duration, col ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY region, ads_duration, col) AS n
    FROM tom_values
),
tom_medians AS (
    SELECT region, ads_duration,
           max(CASE WHEN col = 'rooms' THEN v END) AS m_rooms,
           max(CASE WHEN col = 'floor' THEN v END) AS m_floor,
           max(CASE WHEN col = 'floors_total' THEN v END) AS m_floors_total,
           max(CASE WHEN col = 'balcony' THEN v END) AS m_balcony
    FROM tom_ranked WHERE rn = ceil(CAST(0.5 AS DOUBLE) * n)
    GROUP BY region, ads_duration
),
tom_report AS (
    SELECT g.region, g.ads_duration, CAST(g.n AS BIGINT) AS ads_amount,
           CAST((200 * g.n + sum(g.n) OVER (PARTITION BY g.region)) // (2 * sum(g.n) OVER (PARTITION BY g.region)) AS DOUBLE) / 100 AS ads_part,
           CAST(sign(g.sp) * ((2 * abs(CAST(g.sp * 100000000 AS HUGEINT)) + g.np * 100000000) // (2 * g.np * 100000000)) AS BIGINT) AS avg_price_per_sqm,
           CAST(sign(g.sa) * ((2 * abs(CAST(g.sa * 100000000 AS HUGEINT)) * 100 + g.na * 100000000) // (2 * g.na * 100000000)) AS DOUBLE) / 100 AS avg_total_area,
           CAST(m.m_rooms AS INTEGER) AS mediana_rooms,
           CAST(m.m_floor AS INTEGER) AS mediana_floor,
           CAST(m.m_floors_total AS INTEGER) AS mediana_total_floor,
           CAST(m.m_balcony AS INTEGER) AS mediana_balcony
    FROM tom_groups g
    LEFT JOIN tom_medians m ON m.region = g.region AND m.ads_duration = g.ads_duration
),
