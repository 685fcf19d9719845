-- Discrete percentiles: the value at 1-based rank ceil(p * n) of the n
-- non-NULL values.  Continuous: interpolation at 1-based position 1 + p * (n - 1).
attr_values AS (
    SELECT 'total_area' AS col, total_area AS v FROM flats WHERE total_area IS NOT NULL
    UNION ALL SELECT 'rooms', rooms FROM flats WHERE rooms IS NOT NULL
    UNION ALL SELECT 'balcony', balcony FROM flats WHERE balcony IS NOT NULL
    UNION ALL SELECT 'ceiling_height', ceiling_height FROM flats WHERE ceiling_height IS NOT NULL
),
attr_ranked AS (
    SELECT col, v,
           row_number() OVER (PARTITION BY col ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY col) AS n
    FROM attr_values
),
limits AS (
    SELECT
        max(CASE WHEN col = 'total_area' AND rn = ceil(CAST(0.99 AS DOUBLE) * n) THEN v END) AS total_area_limit,
        CAST(max(CASE WHEN col = 'rooms' AND rn = ceil(CAST(0.99 AS DOUBLE) * n) THEN v END) AS INTEGER) AS rooms_limit,
        CAST(max(CASE WHEN col = 'balcony' AND rn = ceil(CAST(0.99 AS DOUBLE) * n) THEN v END) AS INTEGER) AS balcony_limit,
        max(CASE WHEN col = 'ceiling_height' AND rn = ceil(CAST(0.99 AS DOUBLE) * n) THEN v END) AS ceiling_height_limit_h,
        max(CASE WHEN col = 'ceiling_height' AND rn = ceil(CAST(0.01 AS DOUBLE) * n) THEN v END) AS ceiling_height_limit_l
    FROM attr_ranked
),
price_ranked AS (
    SELECT price_per_sqm AS v,
           row_number() OVER (ORDER BY price_per_sqm) AS rn,
           count(*) OVER () AS n
    FROM listings
    WHERE price_per_sqm IS NOT NULL
),
price_positions AS (
    SELECT max(n) AS n,
           CAST(0.99 AS DOUBLE) * (max(n) - 1) AS pos_h,
           CAST(0.01 AS DOUBLE) * (max(n) - 1) AS pos_l
    FROM price_ranked
),
price_limits AS (
    SELECT
        max(CASE WHEN r.rn = ceil(CAST(0.99 AS DOUBLE) * p.n) THEN r.v END) AS disc_h,
        max(CASE WHEN r.rn = ceil(CAST(0.01 AS DOUBLE) * p.n) THEN r.v END) AS disc_l,
        max(CASE WHEN r.rn = floor(p.pos_h) + 1 THEN r.v END)
            + (max(p.pos_h) - floor(max(p.pos_h)))
            * (max(CASE WHEN r.rn = ceil(p.pos_h) + 1 THEN r.v END) - max(CASE WHEN r.rn = floor(p.pos_h) + 1 THEN r.v END)) AS cont_h,
        max(CASE WHEN r.rn = floor(p.pos_l) + 1 THEN r.v END)
            + (max(p.pos_l) - floor(max(p.pos_l)))
            * (max(CASE WHEN r.rn = ceil(p.pos_l) + 1 THEN r.v END) - max(CASE WHEN r.rn = floor(p.pos_l) + 1 THEN r.v END)) AS cont_l
    FROM price_ranked r, price_positions p
),
