-- Energy per feeder and period, and that of its transformers' meters in the same quarter-hours.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
f AS (
  SELECT asset_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, avg(p) * 0.25 AS energy
  FROM (SELECT DISTINCT * FROM feeder_readings) WHERE p IS NOT NULL AND asset_id IN (SELECT asset_id FROM feeders) GROUP BY ALL
),
m AS (
  SELECT metering_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, avg(p * multiplier / 1000) * 0.25 AS energy
  FROM (SELECT DISTINCT * FROM transformer_readings) WHERE p * multiplier IS NOT NULL GROUP BY ALL
),
l AS (SELECT DISTINCT feeder_id AS asset_id, metering_id FROM meter_links WHERE asset_kind = 'transformer' AND feeder_id IS NOT NULL AND metering_id IS NOT NULL),
s AS (
  SELECT asset_id, g.grain, PSTART(slot, g.grain) AS ps, count(*) AS quarters, sum(energy) AS supplied FROM f CROSS JOIN g GROUP BY ALL
),
d AS (
  SELECT l.asset_id, g.grain, PSTART(m.slot, g.grain) AS ps, count(DISTINCT l.metering_id) AS reporting_meters, sum(m.energy) AS delivered
  FROM m JOIN l USING (metering_id) JOIN f ON f.asset_id = l.asset_id AND f.slot = m.slot CROSS JOIN g GROUP BY ALL
)
SELECT s.asset_id, s.grain, PKEY(s.ps, s.grain) AS period_key, s.quarters, s.supplied,
  (SELECT count(*) FROM l WHERE l.asset_id = s.asset_id) AS meters, coalesce(d.reporting_meters, 0) AS reporting_meters,
  d.delivered, s.supplied - d.delivered AS loss,
  CASE WHEN s.supplied <> 0 THEN (s.supplied - d.delivered) * 100 / s.supplied END AS loss_rate
FROM s LEFT JOIN d ON d.asset_id = s.asset_id AND d.grain = s.grain AND d.ps = s.ps
