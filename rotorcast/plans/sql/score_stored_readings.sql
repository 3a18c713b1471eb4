-- Hard-vote forest class of every stored reading (NULL features read as 0.0).
WITH RECURSIVE r AS (
    SELECT motor_id, millis,
           max(CASE WHEN metric = 'speed' THEN CAST(value AS DOUBLE) END) AS speed,
       max(CASE WHEN metric = 'voltage' THEN CAST(value AS DOUBLE) END) AS voltage,
       max(CASE WHEN metric = 'current' THEN CAST(value AS DOUBLE) END) AS current,
       max(CASE WHEN metric = 'temp' THEN CAST(value AS DOUBLE) END) AS temp,
       max(CASE WHEN metric = 'noise' THEN CAST(value AS DOUBLE) END) AS noise,
       max(CASE WHEN metric = 'vibration' THEN CAST(value AS DOUBLE) END) AS vibration
    FROM telemetry GROUP BY motor_id, millis
),
walk AS (
    SELECT r.motor_id, r.millis, unnest((SELECT list(DISTINCT tree_id) FROM model_nodes)) AS tree_id, 1 AS node_id, 0 AS depth FROM r
    UNION ALL
    SELECT w.motor_id, w.millis, w.tree_id,
           CASE WHEN (CASE nd.feature WHEN 0 THEN coalesce(r.speed, 0) WHEN 1 THEN coalesce(r.voltage, 0) WHEN 2 THEN coalesce(r."current", 0)
                                      WHEN 3 THEN coalesce(r.temp, 0) WHEN 4 THEN coalesce(r.noise, 0) ELSE coalesce(r.vibration, 0) END) <= nd.threshold
                THEN nd.left_node_id ELSE nd.right_node_id END,
           w.depth + 1
    FROM walk w
    JOIN model_nodes nd ON nd.tree_id = w.tree_id AND nd.node_id = w.node_id AND NOT nd.is_leaf
    JOIN r ON r.motor_id = w.motor_id AND r.millis = w.millis
),
leaf AS (
    SELECT w.motor_id, w.millis, w.tree_id, CAST(nd.prediction AS INTEGER) AS vote
    FROM walk w JOIN model_nodes nd ON nd.tree_id = w.tree_id AND nd.node_id = w.node_id AND nd.is_leaf
),
votes AS (
    SELECT motor_id, millis,
           CAST(count(*) FILTER (WHERE vote = 0) AS INTEGER) AS votes_0,
           CAST(count(*) FILTER (WHERE vote = 1) AS INTEGER) AS votes_1,
           CAST(count(*) FILTER (WHERE vote = 2) AS INTEGER) AS votes_2
    FROM leaf GROUP BY motor_id, millis
)
SELECT motor_id, millis,
       CASE WHEN votes_0 >= votes_1 AND votes_0 >= votes_2 THEN 0 WHEN votes_1 >= votes_2 THEN 1 ELSE 2 END AS state,
       votes_0, votes_1, votes_2
FROM votes
