-- Trips per switch unit and month with the running total since January.
WITH m AS (
  SELECT unit_id, period_key AS month, count(*) AS trips
  FROM {{enriched_trips}} e WHERE grain = 'month' GROUP BY ALL
)
SELECT unit_id, month, trips,
  sum(trips) OVER (PARTITION BY unit_id, substr(month, 1, 4) ORDER BY month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trips_ytd
FROM m
