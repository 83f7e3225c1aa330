-- All periods from the first to the last statistics day of the tickets, with their neighbours.
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
b AS (SELECT min(stat_date) AS lo, max(stat_date) AS hi FROM tickets),
d AS (SELECT CAST(x AS DATE) AS day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) AS s(x)),
p AS (SELECT DISTINCT grain, PKEY(day, grain) AS period_key, PSTART(day, grain) AS period_start FROM d CROSS JOIN g),
e AS (
  SELECT *, CAST(period_start - INTERVAL 1 DAY AS DATE) AS before,
    CAST(CASE grain WHEN 'day' THEN period_start + INTERVAL 1 DAY WHEN 'week' THEN period_start + INTERVAL 7 DAY
         WHEN 'month' THEN period_start + INTERVAL 1 MONTH WHEN 'quarter' THEN period_start + INTERVAL 3 MONTH
         WHEN 'half' THEN period_start + INTERVAL 6 MONTH ELSE period_start + INTERVAL 12 MONTH END AS DATE) AS period_end
  FROM p
),
-- every key there is in the years around
k AS (
  SELECT DISTINCT grain, PKEY(day, grain) AS period_key
  FROM (SELECT CAST(x AS DATE) AS day FROM b, generate_series(lo - INTERVAL 800 DAY, hi, INTERVAL 1 DAY) AS s(x)) CROSS JOIN g
)
SELECT e.grain, e.period_key, period_start, period_end, CAST(period_end - INTERVAL 1 DAY AS DATE) AS last_day,
  period_end - period_start AS days, 24 * (period_end - period_start) AS hours,
  24 * (period_start - CAST(date_trunc('year', period_start) AS DATE)) AS hours_before,
  96 * (period_end - period_start) AS expected_samples, PKEY(e.before, e.grain) AS previous_key, k.period_key AS prior_year_key
FROM e LEFT JOIN k ON k.grain = e.grain AND k.period_key = CAST(CAST(e.period_key[1:4] AS INTEGER) - 1 AS VARCHAR) || e.period_key[5:]
