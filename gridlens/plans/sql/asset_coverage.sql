-- Per period of every grain and registered asset: linked meters, reading rows and flags.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
b AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT min(dt) AS lo, max(dt) AS hi FROM feeder_readings UNION ALL
    SELECT min(dt), max(dt) FROM transformer_readings)
),
days AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)),
periods AS (SELECT DISTINCT g.grain, PSTART(day, g.grain) AS period_start FROM days CROSS JOIN g),
assets AS (
  SELECT DISTINCT 'feeder' AS asset_kind, asset_id FROM feeders
  UNION SELECT DISTINCT 'transformer', asset_id FROM transformers
),
links AS (SELECT DISTINCT asset_kind, asset_id, metering_id FROM meter_links WHERE metering_id IS NOT NULL),
meters AS (SELECT asset_kind, asset_id, count(*) AS meters FROM links GROUP BY ALL),
fr AS (
  SELECT 'feeder' AS asset_kind, r.asset_id, g.grain, PSTART(r.dt, g.grain) AS period_start, count(*) AS readings
  FROM feeder_readings r CROSS JOIN g GROUP BY ALL
),
tr AS (
  SELECT 'transformer' AS asset_kind, l.asset_id, g.grain, PSTART(r.dt, g.grain) AS period_start, count(*) AS readings
  FROM transformer_readings r JOIN links l ON l.asset_kind = 'transformer' AND l.metering_id = r.metering_id
  CROSS JOIN g GROUP BY ALL
),
rc AS (SELECT * FROM fr UNION ALL SELECT * FROM tr)
SELECT a.asset_kind, a.asset_id, p.grain, PKEY(p.period_start, p.grain) AS period_key,
  coalesce(m.meters, 0) AS meters, coalesce(m.meters, 0) > 0 AS mapped,
  coalesce(rc.readings, 0) AS readings, coalesce(rc.readings, 0) > 0 AS reporting
FROM assets a CROSS JOIN periods p
LEFT JOIN meters m ON m.asset_kind = a.asset_kind AND m.asset_id = a.asset_id
LEFT JOIN rc ON rc.asset_kind = a.asset_kind AND rc.asset_id = a.asset_id AND rc.grain = p.grain
  AND rc.period_start = p.period_start
