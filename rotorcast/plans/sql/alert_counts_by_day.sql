-- Alerts per UTC day and class, with distinct motors.
WITH RECURSIVE p AS (
    SELECT DISTINCT seq, motor_id, millis, state FROM state_predictions
),
v AS (
    SELECT motor_id, seq, millis, CAST(state AS INTEGER) AS x,
           row_number() OVER (PARTITION BY motor_id ORDER BY seq) AS n
    FROM p
    WHERE state IN (0, 1, 2) AND NOT isnan(state)
),
r AS (
    SELECT motor_id, CAST(0 AS BIGINT) AS n, false AS sched, 0 AS last, 0 AS cnt,
           false AS fired, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS millis,
           CAST(NULL AS INTEGER) AS x, CAST(NULL AS BIGINT) AS rs_seq,
           CAST(NULL AS BIGINT) AS rs_millis, CAST(NULL AS BIGINT) AS rs_n
    FROM (SELECT DISTINCT motor_id FROM v)
    UNION ALL
    SELECT v.motor_id, v.n,
           CASE WHEN r.sched = (v.x = 0) AND v.x = r.last AND r.cnt > 2 THEN NOT r.sched ELSE r.sched END,
           CASE WHEN r.sched = (v.x = 0) AND v.x <> r.last THEN v.x ELSE r.last END,
           CASE WHEN r.sched = (v.x = 0) THEN
                CASE WHEN v.x <> r.last THEN 1 WHEN r.cnt <= 2 THEN r.cnt + 1 ELSE r.cnt END
                ELSE r.cnt END,
           (NOT r.sched) AND v.x <> 0 AND v.x = r.last AND r.cnt > 2,
           v.seq, v.millis, v.x,
           CASE WHEN (NOT r.sched) AND v.x <> 0 AND v.x <> r.last THEN v.seq ELSE r.rs_seq END,
           CASE WHEN (NOT r.sched) AND v.x <> 0 AND v.x <> r.last THEN v.millis ELSE r.rs_millis END,
           CASE WHEN (NOT r.sched) AND v.x <> 0 AND v.x <> r.last THEN v.n ELSE r.rs_n END
    FROM r JOIN v ON v.motor_id = r.motor_id AND v.n = r.n + 1
),
a AS (
    SELECT motor_id, seq, millis, x AS state FROM r WHERE fired
),
e AS (
    SELECT motor_id, seq, millis, state,
           'D846E916-FA87-4ACE-97A6-D0C91C5116C6' AS id,
           'Maintenance Required' AS description,
           coalesce(millis, 0) AS "timestamp",
           'maintenance' AS type,
           'Predictive Maintenance Alert: Machine predicted in state ' ||
             CASE WHEN state = 1 THEN 'BAD_POWER_SUPPLY with impending failure.'
                  ELSE 'ROTOR_LOCK with immediate failure.' END AS reason,
           coalesce(millis, 0) + CASE WHEN state = 1 THEN 14400000 ELSE 0 END AS start,
           coalesce(millis, 0) + CASE WHEN state = 1 THEN 18000000 ELSE 7200000 END AS "end"
    FROM a
)
SELECT CAST(make_timestamp(CAST("timestamp" AS BIGINT) * 1000) AS DATE) AS day, state,
       count(*) AS alerts, count(DISTINCT motor_id) AS motors
FROM e GROUP BY 1, 2
