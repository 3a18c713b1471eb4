-- Each motor's reporting coverage and longest silence between readings.
WITH d AS (SELECT DISTINCT motor_id, millis FROM telemetry),
g AS (SELECT motor_id, millis, millis - lag(millis) OVER (PARTITION BY motor_id ORDER BY millis) AS gap FROM d)
SELECT motor_id, count(*) AS readings, min(millis) AS first_millis, max(millis) AS last_millis, max(gap) AS max_gap_ms
FROM g GROUP BY motor_id
