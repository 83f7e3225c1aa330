-- Hours and numbers of interruptions per month, unit and area, from the times feeders had an open switch.
WITH o AS (
  SELECT t.switch_id, t.ts AS a, coalesce(
    (SELECT min(e.ts) FROM switch_events e WHERE e.switch_id = t.switch_id AND e.switch_state = '1' AND e.ts >= t.ts),
    (SELECT max(ts) FROM switch_events)) AS b
  FROM {{untagged_trips}} t WHERE t.grain = 'month'
),
f AS (SELECT DISTINCT s.feeder_id, o.a, o.b FROM o JOIN switches s USING (switch_id) WHERE o.b > o.a AND s.feeder_id IS NOT NULL),
-- an interruption begins where no other time reaches, and ends where no other goes on
s AS (SELECT DISTINCT feeder_id, a FROM f x WHERE NOT EXISTS (SELECT 1 FROM f y WHERE y.feeder_id = x.feeder_id AND y.a < x.a AND y.b >= x.a)),
e AS (SELECT DISTINCT feeder_id, b FROM f x WHERE NOT EXISTS (SELECT 1 FROM f y WHERE y.feeder_id = x.feeder_id AND y.b > x.b AND y.a <= x.b)),
i AS (SELECT s.feeder_id, s.a, min(e.b) AS b FROM s JOIN e ON e.feeder_id = s.feeder_id AND e.b > s.a GROUP BY ALL),
m AS (
  SELECT CAST(d AS TIMESTAMP) AS a, CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) AS b
  FROM (SELECT date_trunc('month', min(ts)) AS lo, max(ts) AS hi FROM switch_events) r, generate_series(r.lo, r.hi, INTERVAL 1 MONTH) AS g(d)
),
off AS (
  SELECT m.a AS month, i.feeder_id, CAST(i.a >= m.a AS INTEGER) AS begun,
    date_diff('microsecond', greatest(i.a, m.a), least(i.b, m.b)) / 3600000000.0 AS hours
  FROM i JOIN m ON i.a < m.b AND i.b > m.a
),
t AS (SELECT x.*, p.feeder_id FROM {{_transformer_targets}} x JOIN {{transformer_profile}} p USING (asset_id)),
hit AS (
  SELECT off.month, t.unit_id, t.unit_level, t.area, count(DISTINCT t.asset_id) AS affected, sum(off.begun) AS interruptions, sum(off.hours) AS fault
  FROM t JOIN off USING (feeder_id) GROUP BY ALL
)
SELECT strftime(m.a, '%Y%m') AS period_key, d.unit_id, d.unit_level, d.area, d.devices, coalesce(h.affected, 0) AS affected,
  coalesce(h.interruptions, 0) AS interruptions, coalesce(h.fault, 0) AS fault,
  coalesce(h.fault, 0) / d.devices AS saidi, coalesce(h.interruptions, 0) / d.devices AS saifi
FROM {{device_population}} d CROSS JOIN m
LEFT JOIN hit h ON h.month = m.a AND h.unit_id = d.unit_id AND h.unit_level = d.unit_level AND h.area = d.area
