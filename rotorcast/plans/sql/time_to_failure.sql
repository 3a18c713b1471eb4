-- Fixed time to failure of each valid prediction's class.
WITH p AS (
    SELECT DISTINCT seq, motor_id, millis, state FROM state_predictions
),
v AS (
    SELECT motor_id, seq, millis, CAST(state AS INTEGER) AS x,
           row_number() OVER (PARTITION BY motor_id ORDER BY seq) AS n
    FROM p
    WHERE state IN (0, 1, 2) AND NOT isnan(state)
)
SELECT seq, motor_id, millis, x AS state,
       CAST(CASE x WHEN 0 THEN 2592000000 WHEN 1 THEN 14400000 ELSE 0 END AS BIGINT) AS ttf_ms
FROM v
