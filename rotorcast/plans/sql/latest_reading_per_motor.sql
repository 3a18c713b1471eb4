-- Each motor's most recent stored reading.
WITH w AS (
    SELECT motor_id, millis,
           max(CASE WHEN metric = 'speed' THEN CAST(value AS DOUBLE) END) AS speed,
       max(CASE WHEN metric = 'voltage' THEN CAST(value AS DOUBLE) END) AS voltage,
       max(CASE WHEN metric = 'current' THEN CAST(value AS DOUBLE) END) AS current,
       max(CASE WHEN metric = 'temp' THEN CAST(value AS DOUBLE) END) AS temp,
       max(CASE WHEN metric = 'noise' THEN CAST(value AS DOUBLE) END) AS noise,
       max(CASE WHEN metric = 'vibration' THEN CAST(value AS DOUBLE) END) AS vibration,
           count(*) FILTER (WHERE metric NOT IN ('speed', 'voltage', 'current', 'temp', 'noise', 'vibration')) AS others
    FROM telemetry GROUP BY motor_id, millis
)
SELECT w.* FROM w JOIN (SELECT motor_id, max(millis) AS millis FROM telemetry GROUP BY motor_id) m USING (motor_id, millis)
