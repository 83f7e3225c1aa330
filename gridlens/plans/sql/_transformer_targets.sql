-- Registered transformers with every unit and area they count under.
WITH t AS (SELECT DISTINCT asset_id, city_id, crew_id, rural_flag FROM {{_transformer_assets}}),
x AS (
  SELECT t.asset_id, t.rural_flag, c.unit_level AS city_level, c.parent_id AS city_parent, t.city_id,
    w.unit_level AS crew_level, w.parent_id AS crew_parent, t.crew_id
  FROM t LEFT JOIN org_units c ON c.unit_id = t.city_id LEFT JOIN org_units w ON w.unit_id = t.crew_id
),
tg AS (
  SELECT asset_id, rural_flag, '3' AS unit_level,
    (SELECT min(unit_id) FROM org_units WHERE unit_level = '3') AS unit_id FROM x
  UNION ALL
  SELECT asset_id, rural_flag, '4', CASE WHEN city_level = '4' THEN city_id WHEN city_level = '5' THEN city_parent END FROM x
  UNION ALL
  SELECT asset_id, rural_flag, '5', CASE WHEN crew_level = '5' THEN crew_id WHEN crew_level = '8' THEN crew_parent END FROM x
  UNION ALL
  SELECT asset_id, rural_flag, '8', CASE WHEN crew_level = '8' THEN crew_id END FROM x
),
ar AS (
  SELECT asset_id, unit_id, unit_level, CASE WHEN rural_flag = '0' THEN '2' ELSE '3' END AS area FROM tg
  WHERE unit_id IS NOT NULL
  UNION ALL
  SELECT asset_id, unit_id, unit_level, '1' FROM tg WHERE unit_id IS NOT NULL
)
SELECT asset_id, unit_id, unit_level, area FROM ar
