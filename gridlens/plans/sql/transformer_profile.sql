-- Every distinct transformer with its primary metering link and unit labels.
WITH t AS (
  SELECT DISTINCT asset_id, name, city_id, crew_id, rural_flag, ownership_code, rating, run_state FROM {{_transformer_assets}}
),
l AS (
  SELECT asset_id, metering_id, unit_id, feeder_id, pole_id, address, ct_ratio, pt_ratio,
    row_number() OVER (PARTITION BY asset_id ORDER BY metering_id, ct_ratio NULLS LAST, pt_ratio NULLS LAST,
                       unit_id NULLS FIRST, feeder_id NULLS FIRST, pole_id NULLS FIRST, address NULLS FIRST) AS rn
  FROM meter_links WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL
)
SELECT t.asset_id, t.name, t.city_id, t.crew_id, c.unit_name AS crew_name, t.rural_flag, t.ownership_code, t.rating,
  t.run_state, l.metering_id, l.unit_id, u.unit_name, l.feeder_id, l.pole_id, l.address, l.ct_ratio, l.pt_ratio
FROM t LEFT JOIN l ON l.asset_id = t.asset_id AND l.rn = 1
LEFT JOIN org_units u ON u.unit_id = l.unit_id
LEFT JOIN org_units c ON c.unit_id = t.crew_id
