-- Every run of days without a report, per registered asset: all days of the range, less those with readings, in islands.
WITH b AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT min(dt) AS lo, max(dt) AS hi FROM feeder_readings UNION ALL
    SELECT min(dt), max(dt) FROM transformer_readings)
),
assets AS (SELECT DISTINCT 'feeder' AS asset_kind, asset_id FROM feeders UNION SELECT DISTINCT 'transformer', asset_id FROM transformers),
reports AS (
  SELECT DISTINCT 'feeder' AS asset_kind, asset_id, dt FROM feeder_readings
  UNION SELECT DISTINCT 'transformer', l.asset_id, r.dt FROM transformer_readings r
  JOIN meter_links l ON l.asset_kind = 'transformer' AND l.metering_id = r.metering_id
),
silent AS (
  SELECT a.asset_kind, a.asset_id, CAST(d AS DATE) AS day
  FROM assets a CROSS JOIN b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS s(d)
  WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.asset_kind = a.asset_kind AND r.asset_id = a.asset_id AND r.dt = CAST(d AS DATE))
),
islands AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY asset_kind, asset_id ORDER BY day) AS INTEGER) AS island FROM silent),
runs AS (SELECT asset_kind, asset_id, min(day) AS silent_from, max(day) AS silent_to, count(*) AS days FROM islands GROUP BY asset_kind, asset_id, island)
SELECT u.asset_kind, u.asset_id, u.silent_from, u.silent_to, u.days,
  (SELECT max(r.dt) FROM reports r WHERE r.asset_kind = u.asset_kind AND r.asset_id = u.asset_id AND r.dt < u.silent_from) AS last_report,
  u.silent_to = (SELECT hi FROM b) AS ongoing
FROM runs u
