-- New alerts after restarting each motor from its saved scheduler memory.
WITH RECURSIVE p AS (
    SELECT DISTINCT seq, motor_id, millis, state FROM state_predictions
),
v AS (
    SELECT p.motor_id, p.seq, p.millis, CAST(p.state AS INTEGER) AS x,
           row_number() OVER (PARTITION BY p.motor_id ORDER BY p.seq) AS n
    FROM p LEFT JOIN motor_state s ON s.motor_id = p.motor_id
    WHERE p.state IN (0, 1, 2) AND NOT isnan(p.state)
      AND (s.motor_id IS NULL OR coalesce(p.millis, 0) > s.as_of_millis)
),
r AS (
    SELECT m.motor_id, CAST(0 AS BIGINT) AS n, coalesce(s.scheduled, false) AS sched,
           coalesce(s.last_state, 0) AS last, coalesce(s."count", 0) AS cnt,
           false AS fired, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS millis,
           CAST(NULL AS INTEGER) AS x, CAST(NULL AS BIGINT) AS rs_seq,
           CAST(NULL AS BIGINT) AS rs_millis, CAST(NULL AS BIGINT) AS rs_n
    FROM (SELECT DISTINCT motor_id FROM v) m LEFT JOIN motor_state s ON s.motor_id = m.motor_id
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
)
SELECT motor_id, seq, millis, x AS state FROM r WHERE fired
