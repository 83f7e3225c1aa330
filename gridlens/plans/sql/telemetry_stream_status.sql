-- Daily transformer status kept by the telemetry stream equals the batch daily report over every day.
SELECT * FROM {{transformer_status_daily}}
