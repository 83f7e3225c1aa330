-- Feeder alarm summaries of quarters, halves and years merged from month rows.
WITH monthly AS (SELECT * FROM {{feeder_alarms_rollup}} WHERE grain = 'month'),
g AS (SELECT * FROM (VALUES ('quarter'), ('half'), ('year')) AS v(grain)),
stamped AS (
  SELECT m.* EXCLUDE (grain, period_key, period_start), m.period_start AS month_start, g.grain,
    PKEY(m.period_start, g.grain) AS period_key, PSTART(m.period_start, g.grain) AS period_start
  FROM monthly m CROSS JOIN g
),
per_code AS (
  SELECT asset_id, grain, period_key, period_start, code, min(min_severity) AS min_severity,
    sum(duration) AS duration, sum(occurrences) AS occurrences, sum(alarm_days) AS alarm_days
  FROM stamped GROUP BY ALL
),
per_month AS (
  SELECT DISTINCT asset_id, grain, period_key, period_start, month_start, under_comp, over_comp, low_points, high_points
  FROM stamped
),
per_asset AS (
  SELECT asset_id, grain, period_key, period_start, max(under_comp) AS under_comp,
    max(over_comp) AS over_comp, sum(low_points) AS low_points, sum(high_points) AS high_points
  FROM per_month GROUP BY ALL
)
SELECT c.asset_id, c.grain, c.period_key, c.period_start, c.code, c.min_severity, c.duration,
  c.occurrences, c.alarm_days, a.under_comp, a.over_comp, a.low_points, a.high_points
FROM per_code c JOIN per_asset a USING (asset_id, grain, period_key, period_start)
