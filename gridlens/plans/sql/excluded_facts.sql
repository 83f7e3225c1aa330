-- Every row of four fact tables with the first reason to leave it out, counted per day.
WITH a AS (
  SELECT x.*, row_number() OVER (PARTITION BY x) AS copy FROM alarms x
),
r AS (
  SELECT 'feeder_readings' AS source, dt AS day,
    CASE WHEN asset_id NOT IN (SELECT asset_id FROM feeders) THEN 'unregistered'
         WHEN asset_id NOT IN (SELECT asset_id FROM feeders WHERE crew_id IN (SELECT unit_id FROM org_units)) THEN 'crew'
         ELSE 'counted' END AS reason
  FROM feeder_readings
  UNION ALL
  SELECT 'transformer_readings', dt,
    CASE WHEN metering_id NOT IN (SELECT metering_id FROM meter_links WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL) THEN 'unlinked'
         WHEN metering_id NOT IN (SELECT metering_id FROM meter_links WHERE asset_kind = 'transformer' AND metering_id IS NOT NULL
                                  AND asset_id IN (SELECT asset_id FROM transformers)) THEN 'unregistered'
         ELSE 'counted' END
  FROM transformer_readings
  UNION ALL
  SELECT 'alarms', dt,
    CASE WHEN alarm_date <> dt THEN 'date'
         WHEN asset_kind = 'feeder' AND asset_id NOT IN (SELECT asset_id FROM feeders) THEN 'unregistered'
         WHEN copy > 1 THEN 'repeat' ELSE 'counted' END
  FROM a
  UNION ALL
  SELECT 'switch_events', CAST(e.ts AS DATE),
    CASE WHEN e.switch_state IS DISTINCT FROM '0' THEN 'state'
         WHEN EXISTS (SELECT 1 FROM switch_tags t WHERE t.switch_id = e.switch_id AND CAST(t.ts AS DATE) = CAST(e.ts AS DATE)) THEN 'tagged'
         WHEN e.switch_id NOT IN (SELECT switch_id FROM switches) THEN 'unregistered' ELSE 'counted' END
  FROM switch_events e
)
SELECT source, day, reason, count(*) AS rows FROM r GROUP BY ALL
