-- Supply availability per unit, area and day or month, with the hours-weighted cumulative value
-- since 1 January.
WITH o AS (SELECT DISTINCT unit_id, area, scope, grain, period_start, planned, unplanned, fault
           FROM outages WHERE grain IN ('day', 'month')),
s AS (
  SELECT unit_id, area, scope, grain, period_start, sum(planned) AS planned,
    sum(unplanned) AS unplanned, sum(fault) AS fault
  FROM o GROUP BY ALL
),
b AS (
  SELECT s.grain, s.scope, s.unit_id, s.area, s.period_start, d.devices,
    s.planned + s.unplanned + s.fault AS outage,
    CAST(CASE WHEN s.grain = 'day' THEN 24
         ELSE 24 * date_diff('day', s.period_start, s.period_start + INTERVAL 1 MONTH) END AS DOUBLE) AS hours
  FROM s JOIN org_units u ON u.unit_id = s.unit_id
  JOIN {{device_population}} d ON d.unit_id = s.unit_id AND d.unit_level = u.unit_level AND d.area = s.area
),
r AS (SELECT *, round(100.0 * (1.0 - outage / devices / hours), 5) AS rate FROM b)
SELECT grain, scope, unit_id, area, period_start, PKEY(period_start, grain) AS period_key, devices,
  outage, hours, rate,
  CASE WHEN rate IS NOT NULL THEN
    sum(CASE WHEN rate IS NOT NULL THEN rate * hours END) OVER w
    / sum(CASE WHEN rate IS NOT NULL THEN hours END) OVER w END AS cumulative
FROM r
WINDOW w AS (PARTITION BY grain, scope, unit_id, area, year(period_start) ORDER BY period_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
