-- Size, depth, root split and validity of each tree of the saved forest.
WITH n AS (SELECT * FROM model_nodes),
kids AS (
    SELECT DISTINCT tree_id, c AS node_id FROM (
        SELECT tree_id, left_node_id AS c FROM n WHERE NOT is_leaf
        UNION ALL SELECT tree_id, right_node_id FROM n WHERE NOT is_leaf) WHERE c IS NOT NULL
),
chk AS (
    SELECT n.*,
           CASE WHEN n.is_leaf THEN n.left_node_id IS NULL AND n.right_node_id IS NULL
                ELSE n.feature IS NOT NULL AND n.threshold IS NOT NULL
                     AND n.left_node_id = 2 * n.node_id AND n.right_node_id = 2 * n.node_id + 1
                     AND EXISTS (SELECT 1 FROM n l WHERE l.tree_id = n.tree_id AND l.node_id = n.left_node_id)
                     AND EXISTS (SELECT 1 FROM n r WHERE r.tree_id = n.tree_id AND r.node_id = n.right_node_id)
           END AND (n.node_id = 1 OR EXISTS (SELECT 1 FROM kids k WHERE k.tree_id = n.tree_id AND k.node_id = n.node_id)) AS ok
    FROM n
)
SELECT tree_id, count(*) AS nodes, count(*) FILTER (WHERE is_leaf) AS leaves,
       CAST(max(floor(log2(node_id))) AS INTEGER) AS depth,
       max(CASE WHEN node_id = 1 AND NOT is_leaf THEN feature END) AS root_feature,
       max(CASE WHEN node_id = 1 AND NOT is_leaf THEN threshold END) AS root_threshold,
       count(*) FILTER (WHERE node_id = 1) = 1 AND bool_and(ok) AND count(*) = count(DISTINCT node_id) AS valid
FROM chk GROUP BY tree_id
