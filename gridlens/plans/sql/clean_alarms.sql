-- Counted alarm rows of both kinds for every period of every grain, identical rows once.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
dedup AS (SELECT DISTINCT * FROM alarms)
SELECT g.grain, PKEY(a.alarm_date, g.grain) AS period_key, a.*
FROM dedup a CROSS JOIN g
WHERE (a.asset_kind = 'feeder' AND PSTART(a.alarm_date, g.grain) = PSTART(a.dt, g.grain))
   OR (a.asset_kind = 'transformer' AND a.alarm_date = a.dt)
