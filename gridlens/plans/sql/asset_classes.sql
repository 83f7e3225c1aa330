-- Each registered asset by area rule, ownership and capacity band.
WITH a AS (
  SELECT DISTINCT 'feeder' AS asset_kind, asset_id, rural_flag, CAST(NULL AS VARCHAR) AS ownership_code, rating FROM feeders
  UNION
  SELECT DISTINCT 'transformer', asset_id, rural_flag, ownership_code, rating FROM {{_transformer_assets}}
)
SELECT asset_kind, asset_id, rural_flag,
  CASE WHEN rural_flag IS NULL THEN NULL WHEN rural_flag = '1' THEN '3' ELSE '2' END AS area_alarm,
  CASE WHEN rural_flag = '0' THEN '2' ELSE '3' END AS area_trip,
  CASE WHEN rural_flag = '0' THEN '2' WHEN rural_flag = '1' THEN '3' ELSE rural_flag END AS area_rollup,
  CASE WHEN asset_kind = 'transformer' THEN CASE WHEN ownership_code = '05' THEN '2' ELSE '1' END END AS ownership,
  rating,
  CAST(CASE WHEN rating < 100 THEN 1 WHEN rating < 315 THEN 2 WHEN rating < 500 THEN 3 ELSE 4 END AS INTEGER) AS band
FROM a
