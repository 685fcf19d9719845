-- Codes of every flat, mistyped ones replaced by the single valid code that looks the same.
WITH
codes AS (
    SELECT 'city' AS kind, city_id AS code FROM city UNION ALL SELECT 'type', type_id FROM settlement_type
),
looks AS (
    SELECT kind, code, translate(upper(regexp_replace(code, '^\s+|\s+$', '', 'g')), 'АВЕКМНОРСТУХІЈЅ', 'ABEKMHOPCTYXIJS') AS look FROM codes
),
stored AS (
    SELECT DISTINCT 'city' AS kind, city_id AS code FROM flats UNION ALL SELECT DISTINCT 'type', type_id FROM flats
),
checked AS (
    SELECT s.kind, s.code,
           count(*) FILTER (WHERE l.code = s.code) AS same, count(l.code) AS alike, min(l.code) AS found
    FROM stored s
    LEFT JOIN looks l ON l.kind = s.kind
        AND l.look = translate(upper(regexp_replace(s.code, '^\s+|\s+$', '', 'g')), 'АВЕКМНОРСТУХІЈЅ', 'ABEKMHOPCTYXIJS')
    GROUP BY s.kind, s.code
),
repaired AS (
    SELECT kind, code, CASE WHEN same = 0 AND alike = 1 THEN found ELSE code END AS new_code,
           CASE WHEN code IS NULL THEN 'missing' WHEN same > 0 THEN 'valid' WHEN alike = 1 THEN 'repaired' ELSE 'unknown' END AS state
    FROM checked
)
SELECT f.id, c.new_code AS city_id, c.state AS city_check, t.new_code AS type_id, t.state AS type_check
FROM flats f
JOIN repaired c ON c.kind = 'city' AND c.code IS NOT DISTINCT FROM f.city_id
JOIN repaired t ON t.kind = 'type' AND t.code IS NOT DISTINCT FROM f.type_id
