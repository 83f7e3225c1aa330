-- The quarter-hour with the largest load of each unit and period, and the transformers' own peaks.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
m AS (
  SELECT metering_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, avg(p * multiplier) AS load
  FROM (SELECT DISTINCT * FROM transformer_readings) WHERE p * multiplier IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT DISTINCT asset_id, metering_id FROM meter_links
  WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL AND asset_id IN (SELECT asset_id FROM transformers)
),
t AS (SELECT l.asset_id, m.slot, sum(m.load) AS load FROM m JOIN l USING (metering_id) GROUP BY ALL),
u AS (
  SELECT x.unit_id, x.unit_level, x.asset_id, g.grain, PKEY(t.slot, g.grain) AS period_key, t.slot, t.load
  FROM t JOIN {{_transformer_targets}} x ON x.asset_id = t.asset_id AND x.area = '1' CROSS JOIN g
),
s AS (SELECT grain, period_key, unit_id, unit_level, slot, sum(load) AS load, count(*) AS n FROM u GROUP BY ALL),
top AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY grain, period_key, unit_id, unit_level ORDER BY load DESC, slot) = 1
),
own AS (
  SELECT grain, period_key, unit_id, unit_level, count(*) AS devices, sum(load) AS own_peaks
  FROM (SELECT grain, period_key, unit_id, unit_level, asset_id, max(load) AS load FROM u GROUP BY ALL) GROUP BY ALL
)
SELECT grain, period_key, unit_id, unit_level, own.devices, top.load AS peak_load, top.slot AS peak_at, top.n AS peak_devices,
  own.own_peaks, CASE WHEN own.own_peaks <> 0 THEN top.load / own.own_peaks END AS coincidence
FROM top JOIN own USING (grain, period_key, unit_id, unit_level)
