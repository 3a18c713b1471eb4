-- Scheduler snapshot after the resumed run.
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
),
last AS (SELECT motor_id, max(n) AS n FROM r GROUP BY motor_id),
fin AS (SELECT r.* FROM r JOIN last USING (motor_id, n) WHERE r.n > 0),
msg AS (
    SELECT motor_id, 'Topic: ' || motor_id || '/alerts Payload:' || '{"id":"' || id || '","description":"' || description || '","timestamp":' || CAST("timestamp" AS VARCHAR)
         || ',"type":"' || type || '","details":{"reason":"' || reason || '","start":' || CAST(start AS VARCHAR)
         || ',"end":' || CAST("end" AS VARCHAR) || '}}' AS m,
           row_number() OVER (PARTITION BY motor_id ORDER BY seq DESC) AS k
    FROM e
),
applied_t AS (SELECT motor_id, max(coalesce(millis, 0)) AS t FROM v GROUP BY motor_id)
SELECT coalesce(f.motor_id, s.motor_id) AS motor_id,
       coalesce(f.sched, s.scheduled) AS scheduled,
       coalesce(f.last, s.last_state) AS last_state,
       coalesce(f.cnt, s."count") AS "count",
       coalesce(msg.m, s.last_message, '') AS last_message,
       CASE WHEN s.as_of_millis IS NULL THEN applied_t.t WHEN applied_t.t IS NULL THEN s.as_of_millis
            ELSE greatest(s.as_of_millis, applied_t.t) END AS as_of_millis
FROM fin f
FULL OUTER JOIN motor_state s ON s.motor_id = f.motor_id
LEFT JOIN msg ON msg.motor_id = coalesce(f.motor_id, s.motor_id) AND msg.k = 1
LEFT JOIN applied_t ON applied_t.motor_id = coalesce(f.motor_id, s.motor_id)
