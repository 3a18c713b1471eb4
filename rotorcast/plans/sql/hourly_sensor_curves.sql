WITH held AS (
    SELECT motor_id, metric, millis, CAST(value AS DOUBLE) AS value,
        least(millis + 21600000, coalesce(lead(millis) OVER (PARTITION BY motor_id, metric ORDER BY millis), millis + 21600000)) AS until
    FROM telemetry
    WHERE value IS NOT NULL AND isfinite(value)
), parts AS (
    SELECT *, unnest(range(millis // 3600000, (until - 1) // 3600000 + 1)) AS h
    FROM held
), timed AS (
    SELECT *, least(until, (h + 1) * 3600000) - greatest(millis, h * 3600000) AS ms
    FROM parts
)
SELECT motor_id, metric, make_timestamp(h * 3600000000) AS hour,
    count(*) FILTER (WHERE millis // 3600000 = h) AS readings,
    CAST(sum(ms) AS BIGINT) AS held_ms,
    sum(value * ms) / sum(ms) AS avg_value
FROM timed
GROUP BY motor_id, metric, h
