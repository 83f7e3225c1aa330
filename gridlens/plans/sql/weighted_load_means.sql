-- Mean of all samples per asset and period, coarser than a day.
WITH g AS (SELECT * FROM (VALUES ('week'), ('month'), ('quarter'), ('half'), ('year')) AS v(grain)),
r AS (
  SELECT 'feeder' AS asset_kind, asset_id, dt, p FROM feeder_readings
  WHERE asset_id IN (SELECT asset_id FROM feeders WHERE crew_id IN (SELECT unit_id FROM org_units))
  UNION ALL
  SELECT 'transformer', l.asset_id, r.dt, r.p FROM transformer_readings r
  JOIN (SELECT DISTINCT asset_id, metering_id FROM meter_links WHERE asset_kind = 'transformer') l USING (metering_id)
  WHERE l.asset_id IN (SELECT asset_id FROM transformers)
),
s AS (
  SELECT asset_kind, asset_id, g.grain, PSTART(dt, g.grain) AS ps, count(p) AS samples_p, avg(p) AS mean_p, max(p) AS max_p
  FROM r CROSS JOIN g WHERE p IS NOT NULL GROUP BY ALL
)
SELECT asset_kind, asset_id, grain, PKEY(ps, grain) AS period_key, samples_p, mean_p, max_p,
  CASE WHEN max_p <> 0 THEN mean_p / max_p END AS load_factor
FROM s
