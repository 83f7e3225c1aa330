-- Every distinct ticket statistics date with its period at all six grains.
WITH d AS (SELECT DISTINCT stat_date AS date FROM tickets WHERE stat_date IS NOT NULL),
g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
s AS (SELECT d.date, g.grain, PKEY(d.date, g.grain) AS period_key, PSTART(d.date, g.grain) AS period_start FROM d CROSS JOIN g)
SELECT date, grain, period_key, period_start,
  CAST(CASE grain WHEN 'day' THEN period_start + INTERVAL 1 DAY WHEN 'week' THEN period_start + INTERVAL 7 DAY
       WHEN 'month' THEN period_start + INTERVAL 1 MONTH WHEN 'quarter' THEN period_start + INTERVAL 3 MONTH
       WHEN 'half' THEN period_start + INTERVAL 6 MONTH ELSE period_start + INTERVAL 12 MONTH END AS DATE) AS period_end
FROM s
