-- Per motor and UTC day: readings, and how many lack each scored metric.
WITH w AS (
    SELECT motor_id, millis,
           max(CASE WHEN metric = 'speed' THEN CAST(value AS DOUBLE) END) AS speed,
           max(CASE WHEN metric = 'voltage' THEN CAST(value AS DOUBLE) END) AS voltage,
           max(CASE WHEN metric = 'current' THEN CAST(value AS DOUBLE) END) AS "current",
           max(CASE WHEN metric = 'temp' THEN CAST(value AS DOUBLE) END) AS temp,
           max(CASE WHEN metric = 'noise' THEN CAST(value AS DOUBLE) END) AS noise,
           max(CASE WHEN metric = 'vibration' THEN CAST(value AS DOUBLE) END) AS vibration
    FROM telemetry GROUP BY motor_id, millis
)
SELECT motor_id, CAST(make_timestamp(millis * 1000) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE speed IS NULL) AS missing_speed,
       count(*) FILTER (WHERE voltage IS NULL) AS missing_voltage,
       count(*) FILTER (WHERE "current" IS NULL) AS missing_current,
       count(*) FILTER (WHERE temp IS NULL) AS missing_temp,
       count(*) FILTER (WHERE noise IS NULL) AS missing_noise,
       count(*) FILTER (WHERE vibration IS NULL) AS missing_vibration
FROM w GROUP BY 1, 2
