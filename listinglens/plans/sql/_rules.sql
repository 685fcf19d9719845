-- Each outlier rule is a row of open bounds, and each flat has one row per rule.
-- A pair in `broken` says that the flat's value lies on or beyond a bound, or is
-- missing where the rule asks for a value.
bounds AS (
    SELECT 'total_area' AS rule, CAST(NULL AS DOUBLE) AS low, CAST(total_area_limit AS DOUBLE) AS high, false AS may_miss FROM limits
    UNION ALL SELECT 'rooms', NULL, rooms_limit, true FROM limits
    UNION ALL SELECT 'balcony', NULL, balcony_limit, true FROM limits
    UNION ALL SELECT 'ceiling_height', ceiling_height_limit_l, ceiling_height_limit_h, true FROM limits
    UNION ALL SELECT 'price_cont', cont_l, cont_h, false FROM price_limits
    UNION ALL SELECT 'price_disc', disc_l, disc_h, false FROM price_limits
),
observed AS (
    SELECT id, unnest([
        {'rule': 'total_area', 'v': CAST(total_area AS DOUBLE)}, {'rule': 'rooms', 'v': CAST(rooms AS DOUBLE)},
        {'rule': 'balcony', 'v': CAST(balcony AS DOUBLE)}, {'rule': 'ceiling_height', 'v': CAST(ceiling_height AS DOUBLE)},
        {'rule': 'price_cont', 'v': CAST(price_per_sqm AS DOUBLE)}, {'rule': 'price_disc', 'v': CAST(price_per_sqm AS DOUBLE)}
    ], recursive := true)
    FROM listings
),
broken AS (
    SELECT rule, id
    FROM observed JOIN bounds USING (rule)
    WHERE CASE WHEN v IS NULL THEN NOT may_miss ELSE greatest(v - high, low - v) >= 0 END
),
