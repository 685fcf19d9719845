-- Seasonality report rows: months present on both sides, shares and dense
-- ranks computed over those rows only.
season_joined AS (
    SELECT p.m, mn.label AS exposition_month,
           p.n AS pn, p.avg_price AS p_price, p.avg_area AS p_area,
           s.n AS sn, s.avg_price AS s_price, s.avg_area AS s_area
    FROM pub_profile p
    JOIN sale_profile s ON s.m = p.m
    JOIN month_names mn ON mn.m = p.m
),
season_report AS (
    SELECT m, exposition_month,
           CAST(pn AS BIGINT) AS expos_ads_amount,
           CAST((200 * pn + sum(pn) OVER ()) // (2 * sum(pn) OVER ()) AS DOUBLE) / 100 AS exposition_part,
           CAST(dense_rank() OVER (ORDER BY pn DESC) AS BIGINT) AS exposition_rank,
           CAST(sn AS BIGINT) AS sale_ads_amount,
           CAST((200 * sn + sum(sn) OVER ()) // (2 * sum(sn) OVER ()) AS DOUBLE) / 100 AS sale_part,
           CAST(dense_rank() OVER (ORDER BY sn DESC) AS BIGINT) AS sale_rank,
           p_price AS expos_avg_price_per_sqm, p_area AS expos_avg_total_area,
           s_price AS sale_avg_price_per_sqm, s_area AS sale_avg_total_area
    FROM season_joined
),
