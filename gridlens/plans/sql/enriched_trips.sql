-- Untagged trips of registered switches with unit, area and the feeder's line type and length.
WITH sw AS (SELECT DISTINCT switch_id, unit_id, rural_flag, feeder_id FROM switches),
ln AS (SELECT DISTINCT asset_id, line_type, length FROM feeders)
SELECT u.grain, u.period_key, u.switch_id, u.ts, sw.unit_id, sw.rural_flag,
  CASE WHEN sw.rural_flag = '0' THEN '2' ELSE '3' END AS area, sw.feeder_id, ln.line_type, ln.length
FROM {{untagged_trips}} u
JOIN sw ON sw.switch_id = u.switch_id
LEFT JOIN ln ON ln.asset_id = sw.feeder_id
