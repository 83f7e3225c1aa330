-- Feeder and transformer telemetry in one shape.
SELECT 'feeder' AS asset_kind, asset_id AS device_id, ts, dt, uab AS ua, ubc AS ub, uca AS uc, ia, ib, ic, p, q,
  sqrt(p * p + q * q) AS s, 1.0::DOUBLE AS multiplier
FROM feeder_readings
UNION ALL
SELECT 'transformer', metering_id, ts, dt, ua, ub, uc, ia, ib, ic, p, q, s, multiplier FROM transformer_readings
