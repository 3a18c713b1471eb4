-- Counts, NULLs, NaNs, min, max and mean per motor, metric and UTC day.
SELECT motor_id, metric, CAST(make_timestamp(millis * 1000) AS DATE) AS day,
       count(*) AS readings,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(value)) AS nans,
       min(CAST(value AS DOUBLE)) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(CAST(value AS DOUBLE)) FILTER (WHERE NOT isnan(value)) AS max_value,
       avg(CAST(value AS DOUBLE)) FILTER (WHERE NOT isnan(value)) AS avg_value
FROM telemetry GROUP BY 1, 2, 3
