-- Hours from report to restoration per ticket row and the repair-time band.
WITH h AS (
  SELECT ticket_id, stat_date, reported_at, restored_at,
    date_diff('microsecond', reported_at, restored_at) / 3600000000.0 AS repair_hours
  FROM tickets
)
SELECT *, CASE WHEN repair_hours < 12 THEN '401' WHEN repair_hours < 24 THEN '402' ELSE '403' END AS band
FROM h
