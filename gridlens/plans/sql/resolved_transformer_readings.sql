-- Transformer readings re-keyed to every registered transformer linked to their meter.
WITH l AS (
  SELECT DISTINCT asset_id, metering_id FROM meter_links
  WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL
    AND asset_id IN (SELECT asset_id FROM transformers)
)
SELECT l.asset_id, r.metering_id, r.ts, r.dt, r.ua, r.ub, r.uc, r.ia, r.ib, r.ic, r.p, r.q, r.s, r.multiplier
FROM transformer_readings r JOIN l ON l.metering_id = r.metering_id
