-- Audit of alarms stored by dt, one file per day: every day from the first to the last dt.
WITH b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM alarms),
days AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)),
c AS (SELECT dt, count(*) AS n FROM alarms GROUP BY dt)
SELECT d.day, CASE WHEN c.n IS NULL THEN 0 ELSE 1 END AS files, c.n AS rows,
  CASE WHEN c.n IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM days d LEFT JOIN c ON c.dt = d.day
