-- Periods held by the ticket summary store after storing every period of every grain: each period
-- from the first to the last statistics day, with its number of summary rows (0 when it has none).
WITH g AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
b AS (SELECT min(stat_date) AS lo, max(stat_date) AS hi FROM tickets),
days AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)),
periods AS (SELECT DISTINCT g.grain, PKEY(day, g.grain) AS period_key FROM days CROSS JOIN g),
counts AS (SELECT grain, period_key, count(*) AS n FROM {{ticket_summary}} GROUP BY ALL)
SELECT p.grain, p.period_key, coalesce(c.n, 0) AS rows
FROM periods p LEFT JOIN counts c USING (grain, period_key)
