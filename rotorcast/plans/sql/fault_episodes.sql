-- Maximal runs of equal consecutive fault classes per motor.
WITH p AS (
    SELECT DISTINCT seq, motor_id, millis, state FROM state_predictions
),
v AS (
    SELECT motor_id, seq, millis, CAST(state AS INTEGER) AS x,
           row_number() OVER (PARTITION BY motor_id ORDER BY seq) AS n
    FROM p
    WHERE state IN (0, 1, 2) AND NOT isnan(state)
),
g AS (
    SELECT *, n - row_number() OVER (PARTITION BY motor_id, x ORDER BY n) AS grp FROM v
)
SELECT motor_id, x AS state, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS readings,
       min(millis) AS first_millis, max(millis) AS last_millis
FROM g WHERE x IN (1, 2) GROUP BY motor_id, x, grp
