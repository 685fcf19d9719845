-- Publication and removal month of each cleaned listing of the discrete trim;
-- the removal time is the publication date at midnight plus the days active.
season_rows AS (
    SELECT id, price_per_sqm, total_area,
           month(first_day_exposition) AS pub_m,
           month(CAST(first_day_exposition AS TIMESTAMP)
                 + to_microseconds(CAST(round(days_exposition * 86400000000) AS BIGINT))) AS sale_m
    FROM clean_disc
),
pub_stats AS (
    SELECT pub_m AS m, count(id) AS n,
           sum(CAST(price_per_sqm AS DECIMAL(28, 8))) AS sp, count(price_per_sqm) AS np,
           sum(CAST(total_area AS DECIMAL(28, 8))) AS sa, count(total_area) AS na
    FROM season_rows GROUP BY pub_m
),
sale_stats AS (
    SELECT sale_m AS m, count(id) AS n,
           sum(CAST(price_per_sqm AS DECIMAL(28, 8))) AS sp, count(price_per_sqm) AS np,
           sum(CAST(total_area AS DECIMAL(28, 8))) AS sa, count(total_area) AS na
    FROM season_rows GROUP BY sale_m
),
pub_profile AS (
    SELECT m, n,
        CAST(sign(sp) * ((2 * abs(CAST(sp * 100000000 AS HUGEINT)) + np * 100000000) // (2 * np * 100000000)) AS BIGINT) AS avg_price,
        CAST(sign(sa) * ((2 * abs(CAST(sa * 100000000 AS HUGEINT)) * 100 + na * 100000000) // (2 * na * 100000000)) AS DOUBLE) / 100 AS avg_area
    FROM pub_stats
),
sale_profile AS (
    SELECT m, n,
        CAST(sign(sp) * ((2 * abs(CAST(sp * 100000000 AS HUGEINT)) + np * 100000000) // (2 * np * 100000000)) AS BIGINT) AS avg_price,
        CAST(sign(sa) * ((2 * abs(CAST(sa * 100000000 AS HUGEINT)) * 100 + na * 100000000) // (2 * na * 100000000)) AS DOUBLE) / 100 AS avg_area
    FROM sale_stats
),
