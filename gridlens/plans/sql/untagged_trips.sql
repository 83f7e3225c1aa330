-- Trips (open events) of every period of every grain, minus switches tagged in that period.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
ev AS (SELECT switch_id, ts, CAST(ts AS DATE) AS d FROM switch_events WHERE switch_state = '0'),
tg AS (SELECT switch_id, CAST(ts AS DATE) AS d FROM switch_tags),
trips AS (SELECT g.grain, PKEY(e.d, g.grain) AS period_key, e.switch_id, e.ts FROM ev e CROSS JOIN g),
tags AS (SELECT DISTINCT g.grain, PKEY(t.d, g.grain) AS period_key, t.switch_id FROM tg t CROSS JOIN g)
SELECT r.grain, r.period_key, r.switch_id, r.ts FROM trips r
WHERE NOT EXISTS (
  SELECT 1 FROM tags t WHERE t.grain = r.grain AND t.period_key = r.period_key AND t.switch_id = r.switch_id
)
