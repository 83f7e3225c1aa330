-- The figures of several reports per month and unit, for all areas together.
WITH r AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi FROM switch_events
    UNION ALL SELECT min(stat_date), max(stat_date) FROM tickets
    UNION ALL SELECT least(min(dt), min(alarm_date)), greatest(max(dt), max(alarm_date)) FROM alarms
  )
),
m AS (SELECT strftime(d, '%Y%m') AS period_key FROM r, generate_series(date_trunc('month', r.lo), r.hi, INTERVAL 1 MONTH) AS g(d)),
tr AS (SELECT unit_id, period_key, trips FROM {{trip_summary}} WHERE grain = 'month' AND area = '1'),
k AS (
  SELECT t.ticket_id, strftime(t.stat_date, '%Y%m') AS period_key, t.unit_id, o.unit_level, o.parent_id,
    date_diff('microsecond', t.reported_at, t.restored_at) / 3600000000.0 AS hours
  FROM tickets t LEFT JOIN org_units o ON o.unit_id = t.unit_id
),
kt AS (
  SELECT ticket_id, period_key, hours, (SELECT min(unit_id) FROM org_units WHERE unit_level = '3') AS unit_id FROM k
  UNION ALL SELECT ticket_id, period_key, hours, unit_id FROM k WHERE unit_level IN ('4', '5', '8')
  UNION ALL SELECT ticket_id, period_key, hours, parent_id FROM k WHERE unit_level = '5'
),
ks AS (SELECT unit_id, period_key, count(DISTINCT ticket_id) AS tickets, sum(hours) AS hours FROM kt GROUP BY ALL),
fa AS (
  SELECT * FROM {{feeder_unit_alarms_city}} WHERE grain = 'month' AND unit_level IN ('3', '4')
  UNION ALL SELECT * FROM {{feeder_unit_alarms_crew}} WHERE grain = 'month' AND unit_level IN ('5', '8')
),
fs AS (
  SELECT unit_id, period_key, sum(registered) FILTER (item = 'load') AS feeders, sum(reporting) FILTER (item = 'load') AS reporting_feeders,
    sum(affected) FILTER (item = 'voltage') AS voltage_feeders, sum(affected) FILTER (item = 'load') AS load_feeders
  FROM fa GROUP BY ALL
),
su AS (SELECT * FROM {{supply_reliability}} WHERE grain = 'month' AND area = '1')
SELECT m.period_key, u.unit_id, u.unit_name, u.unit_level, coalesce(d.devices, 0) AS devices, coalesce(tr.trips, 0) AS trips,
  coalesce((SELECT sum(y.trips) FROM tr y WHERE y.unit_id = u.unit_id AND y.period_key BETWEEN m.period_key[:4] || '01' AND m.period_key), 0) AS trips_ytd,
  coalesce(ks.tickets, 0) AS tickets, ks.hours / ks.tickets AS mean_repair_hours, su.rate, su.cumulative,
  coalesce(fs.feeders, 0) AS feeders, coalesce(fs.reporting_feeders, 0) AS reporting_feeders,
  coalesce(fs.voltage_feeders, 0) AS voltage_feeders, coalesce(fs.load_feeders, 0) AS load_feeders
FROM org_units u CROSS JOIN m
LEFT JOIN {{device_population}} d ON d.unit_id = u.unit_id AND d.unit_level = u.unit_level AND d.area = '1'
LEFT JOIN tr ON tr.unit_id = u.unit_id AND tr.period_key = m.period_key
LEFT JOIN ks ON ks.unit_id = u.unit_id AND ks.period_key = m.period_key
LEFT JOIN su ON su.unit_id = u.unit_id AND su.period_key = m.period_key AND su.scope = CASE WHEN u.unit_level = '8' THEN 'crew' ELSE 'city' END
LEFT JOIN fs ON fs.unit_id = u.unit_id AND fs.period_key = m.period_key
