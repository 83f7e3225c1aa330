-- Alarms seen in single readings per transformer, day and code, beside the delivered ones.
WITH c AS (SELECT * FROM (VALUES ('00110'), ('00111'), ('00112'), ('00115'), ('00139')) AS v(code)),
a AS (SELECT asset_id, rating FROM {{_transformer_assets}}),
r AS (
  SELECT a.asset_id, CAST(r.ts AS DATE) AS day, r.ts, hour(r.ts) * 4 + minute(r.ts) // 15 AS quarter,
    greatest(r.ua, r.ub, r.uc) AS high, least(r.ua, r.ub, r.uc) AS low,
    CASE WHEN r.ia + r.ib + r.ic IS NOT NULL AND greatest(r.ia, r.ib, r.ic) <> 0
      THEN (greatest(r.ia, r.ib, r.ic) - least(r.ia, r.ib, r.ic)) * 100 / greatest(r.ia, r.ib, r.ic) END AS unbalance,
    CASE WHEN a.rating <> 0 THEN sqrt(r.p * r.p + r.q * r.q) * r.multiplier * 100 / a.rating END AS rate
  FROM transformer_readings r
  JOIN (SELECT DISTINCT asset_id, metering_id FROM meter_links WHERE asset_kind = 'transformer') l USING (metering_id)
  JOIN a USING (asset_id)
),
x AS (
  SELECT asset_id, day, quarter, ts, '00110' AS code, high AS v, high AS size FROM r WHERE high > 235.4
  UNION ALL SELECT asset_id, day, quarter, ts, '00111', low, -low FROM r WHERE low < 198
  UNION ALL SELECT asset_id, day, quarter, ts, '00112', unbalance, unbalance FROM r WHERE unbalance > 15
  UNION ALL SELECT asset_id, day, quarter, ts, '00115', rate, rate FROM r WHERE rate > 100
  UNION ALL SELECT asset_id, day, quarter, ts, '00139', rate, rate FROM r WHERE rate > 80
),
q AS (SELECT DISTINCT asset_id, day, code, quarter FROM x),
runs AS (
  SELECT asset_id, day, code, count(*) AS n, count(*) FILTER (before IS NULL OR before < quarter - 1) AS occurrences
  FROM (SELECT *, lag(quarter) OVER (PARTITION BY asset_id, day, code ORDER BY quarter) AS before FROM q) GROUP BY ALL
),
w AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY asset_id, day, code ORDER BY size DESC, ts) = 1),
d AS (
  SELECT DISTINCT asset_id, alarm_date AS day, code FROM alarms
  WHERE asset_kind = 'transformer' AND code IN (SELECT code FROM c) AND asset_id IN (SELECT asset_id FROM a)
),
n AS (SELECT asset_id, day, count(DISTINCT quarter) AS quarters FROM r GROUP BY ALL)
SELECT k.asset_id, k.day, k.code, coalesce(runs.occurrences, 0) AS occurrences, coalesce(runs.n, 0) / 4 AS duration,
  w.v AS worst, w.ts AS worst_at, coalesce(n.quarters, 0) AS quarters, d.code IS NOT NULL AS delivered
FROM (SELECT asset_id, day, code FROM runs UNION SELECT asset_id, day, code FROM d) k
LEFT JOIN runs USING (asset_id, day, code) LEFT JOIN w USING (asset_id, day, code)
LEFT JOIN d ON d.asset_id = k.asset_id AND d.day = k.day AND d.code = k.code
LEFT JOIN n ON n.asset_id = k.asset_id AND n.day = k.day
