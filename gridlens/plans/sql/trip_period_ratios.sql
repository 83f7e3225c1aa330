-- Trips and tripping switches per switch unit, month or quarter, with previous-period and
-- prior-year ratios.
WITH a AS (
  SELECT unit_id, grain, period_key, count(*) AS trips, count(DISTINCT switch_id) AS switches,
    min(PSTART(d, grain)) AS ps
  FROM (SELECT *, CAST(ts AS DATE) AS d FROM {{enriched_trips}}) e WHERE grain IN ('month', 'quarter') GROUP BY ALL
)
SELECT c.unit_id, c.grain, c.period_key, c.trips, c.switches,
  CASE WHEN p.trips <> 0 THEN c.trips / p.trips END AS prev_ratio_trips,
  CASE WHEN p.switches <> 0 THEN c.switches / p.switches END AS prev_ratio_switches,
  CASE WHEN y.trips <> 0 THEN c.trips / y.trips END AS yoy_ratio_trips,
  CASE WHEN y.switches <> 0 THEN c.switches / y.switches END AS yoy_ratio_switches
FROM a c
LEFT JOIN a p ON p.unit_id IS NOT DISTINCT FROM c.unit_id AND p.grain = c.grain
  AND p.ps = c.ps - CASE WHEN c.grain = 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 3 MONTH END
LEFT JOIN a y ON y.unit_id IS NOT DISTINCT FROM c.unit_id AND y.grain = c.grain
  AND y.ps = c.ps - INTERVAL 12 MONTH
