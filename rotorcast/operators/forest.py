"""Random-forest node tables: validation, SQL scoring and export from Spark ML.

A forest is stored as a node table, one row per tree node. To score, the
(bounded) node table is loaded once and compiled into one short expression
per tree: the tree's split features, thresholds and children become literal
arrays, and a fixed-length ``aggregate`` over its depth walks from the root
to a leaf. Scoring is then a plain projection in the JVM, with no Python, no
join and no per-node expression tree for the optimizer to copy. The hard vote
counts the trees' leaf classes (ties to the lowest class); the soft vote
averages normalised leaf class counts, as Spark ML does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotorcast.config import ship_package


@dataclass
class Node:
    is_leaf: bool
    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    label: float | None
    counts: list | None = None


def summarise(nodes: DataFrame) -> DataFrame:
    """Per tree: size, leaves, depth, root split and whether the tree is well formed.

    Expects the stored layout (``node_id`` in heap order: children of n are 2n
    and 2n+1). A tree is valid when node 1 exists, every split has a feature, a
    threshold and both children present as 2n and 2n+1, no leaf has children,
    and every node other than 1 is the child of a split.
    """
    n = nodes.select(
        "tree_id", "node_id", "is_leaf", "feature", "threshold", "left_node_id", "right_node_id"
    )
    parents = (
        n.where(~F.col("is_leaf"))
        .select("tree_id", F.explode(F.array("left_node_id", "right_node_id")).alias("node_id"))
        .where(F.col("node_id").isNotNull())
        .distinct()
        .withColumn("has_parent", F.lit(True))
    )
    ids = n.select("tree_id", "node_id").distinct()
    left_ok = ids.select("tree_id", F.col("node_id").alias("left_node_id")).withColumn("l_ok", F.lit(True))
    right_ok = ids.select("tree_id", F.col("node_id").alias("right_node_id")).withColumn("r_ok", F.lit(True))
    x = (
        n.join(parents, ["tree_id", "node_id"], "left")
        .join(left_ok, ["tree_id", "left_node_id"], "left")
        .join(right_ok, ["tree_id", "right_node_id"], "left")
    )
    split_ok = (
        F.col("feature").isNotNull()
        & F.col("threshold").isNotNull()
        & (F.col("left_node_id") == F.col("node_id") * 2)
        & (F.col("right_node_id") == F.col("node_id") * 2 + 1)
        & F.coalesce(F.col("l_ok"), F.lit(False))
        & F.coalesce(F.col("r_ok"), F.lit(False))
    )
    leaf_ok = F.col("left_node_id").isNull() & F.col("right_node_id").isNull()
    node_ok = F.when(F.col("is_leaf"), leaf_ok).otherwise(split_ok) & (
        (F.col("node_id") == 1) | F.coalesce(F.col("has_parent"), F.lit(False))
    )
    depth = F.floor(F.log2(F.col("node_id"))).cast("int")
    root = F.col("node_id") == 1
    return x.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("is_leaf")).alias("leaves"),
        F.max(depth).alias("depth"),
        F.max(F.when(root & ~F.col("is_leaf"), F.col("feature"))).alias("root_feature"),
        F.max(F.when(root & ~F.col("is_leaf"), F.col("threshold"))).alias("root_threshold"),
        (F.count_if(root) == 1).alias("_has_root"),
        F.bool_and(node_ok).alias("_nodes_ok"),
        (F.count(F.lit(1)) == F.count_distinct("node_id")).alias("_unique"),
    ).select(
        "tree_id", "nodes", "leaves", "depth", "root_feature", "root_threshold",
        (F.col("_has_root") & F.col("_nodes_ok") & F.col("_unique")).alias("valid"),
    )


def load_stored_forest(nodes: DataFrame, validate: bool = True) -> dict[int, dict[int, Node]]:
    """Load a stored node table (heap-ordered ids) for scoring; validates it first."""
    if validate:
        bad = summarise(nodes).where(~F.col("valid")).select("tree_id").collect()
        if bad:
            raise ValueError(f"forest node table is malformed in trees {[r.tree_id for r in bad]}")
    return _collect(
        nodes.select(
            "tree_id", "node_id", "is_leaf", "feature", "threshold",
            F.col("left_node_id").alias("left"), F.col("right_node_id").alias("right"),
            F.col("prediction").alias("label"), F.lit(None).cast("array<double>").alias("counts"),
        ),
        root=lambda tree: 1,
    )


def _collect(nodes: DataFrame, root) -> dict:
    forest: dict[int, dict[int, Node]] = {}
    for r in nodes.collect():
        forest.setdefault(int(r.tree_id), {})[int(r.node_id)] = Node(
            bool(r.is_leaf), r.feature, r.threshold, r.left, r.right, r.label,
            list(r.counts) if r.counts is not None else None,
        )
    for tree_id, tree in forest.items():
        tree["__root__"] = root(tree)
    return forest


def _json_array(values, kind: str) -> str:
    """A literal array as one folded ``from_json`` call (cheap to parse and plan)."""
    import json

    return f"from_json('{json.dumps(list(values))}', 'array<{kind}>')"


def _dense(tree: dict) -> tuple[list, int]:
    """Dense arrays of one tree, root at index 0: (feature, threshold, left, right, node), depth.

    A leaf points to itself on both sides, so a walk of fixed length stays on
    the leaf it reaches whatever the comparison gives.
    """
    root = tree["__root__"]
    order, index, depth = [], {}, 0
    stack = [(root, 0)]
    while stack:
        nid, d = stack.pop()
        index[nid] = len(order)
        order.append(nid)
        node = tree[nid]
        if not node.is_leaf:
            depth = max(depth, d + 1)
            stack.append((node.right, d + 1))
            stack.append((node.left, d + 1))
    feat, thr, left, right = [], [], [], []
    for i, nid in enumerate(order):
        node = tree[nid]
        if node.is_leaf:
            feat.append(0)
            thr.append(0.0)
            left.append(i)
            right.append(i)
        else:
            feat.append(int(node.feature))
            thr.append(float(node.threshold))
            left.append(index[node.left])
            right.append(index[node.right])
    return (feat, thr, left, right, [tree[nid] for nid in order]), depth


def _walk(df: DataFrame, forest: dict, features: list[str]) -> tuple[DataFrame, dict]:
    """Walk every tree to its leaf; returns the frame with ``_n{t}`` leaf indexes.

    Each tree is one ``aggregate`` over its depth with the tree's arrays as
    literals: a compact expression whatever the optimizer inlines or pushes.
    NaN compares greater than every number, so a NaN feature goes right.
    """
    dense = {tid: _dense(tree) for tid, tree in sorted(forest.items())}
    base = [f"`{c}`" for c in df.columns]
    df = df.selectExpr(*base, f"array({', '.join(f'CAST(`{c}` AS DOUBLE)' for c in features)}) AS _x")
    exprs = []
    for tid, ((feat, thr, left, right, _nodes), depth) in dense.items():
        if depth == 0:
            exprs.append(f"0 AS _n{tid}")
            continue
        f, h = _json_array(feat, "int"), _json_array(thr, "double")
        lft, rgt = _json_array(left, "int"), _json_array(right, "int")
        exprs.append(
            f"aggregate(sequence(1, {depth}), 0, (n, i) -> "
            f"IF(get(_x, get({f}, n)) <= get({h}, n), get({lft}, n), get({rgt}, n))) AS _n{tid}"
        )
    return df.selectExpr(*base, *exprs), dense


_ARGMAX = (
    "aggregate({arr}, named_struct('i', 0, 'bi', 0, 'bv', CAST(NULL AS {t})), "
    "(a, v) -> named_struct('i', a.i + 1, 'bi', IF(a.bv IS NULL OR v > a.bv, a.i, a.bi), "
    "'bv', IF(a.bv IS NULL OR v > a.bv, v, a.bv)), a -> a.bi)"
)


def tree_labels(df: DataFrame, forest: dict, features: list[str]) -> DataFrame:
    """Add ``_labels``: the leaf class of every tree, as an int array in tree order."""
    walked, dense = _walk(df, forest, features)
    base = [f"`{c}`" for c in df.columns]
    labels = [f"get({_json_array([int(nd.label) for nd in arrs[4]], 'int')}, _n{t})" for t, (arrs, _d) in dense.items()]
    return walked.selectExpr(*base, f"array({', '.join(labels)}) AS _labels")


def hard_vote(df: DataFrame, forest: dict, features: list[str], classes=(0, 1, 2)) -> DataFrame:
    """Add ``votes_k`` per class and ``state``, the class with most votes (ties to the lowest).

    The votes and the winner come from one ``aggregate`` over the trees' leaf
    classes, emitted through a one-row ``inline`` generator: the generator
    evaluates its input once per row, so the optimizer cannot copy the tree
    walk into every output column.
    """
    base = [f"`{c}`" for c in df.columns]
    lab = tree_labels(df, forest, features)
    zeros = ", ".join("0" for _ in classes)
    cls = _json_array(list(classes), "int")
    fields = ", ".join(f"'votes_{k}', acc[{i}]" for i, k in enumerate(classes))
    best = _ARGMAX.format(arr="acc", t="INT")
    r = (
        f"aggregate(_labels, array({zeros}), "
        f"(acc, l) -> transform(acc, (c, k) -> c + IF(get({cls}, k) = l, 1, 0)), "
        f"acc -> named_struct({fields}, 'state', get({cls}, {best})))"
    )
    return lab.selectExpr(*base, f"inline(array({r}))")


def _vote_fn(trees: list[tuple], features: list[str], classes: tuple[int, ...]):
    def run(batches):
        kinds = np.array(classes, dtype=np.int32)
        for rb in batches:
            # A NULL feature reads as NaN: both go right at every split.
            x = np.column_stack([rb.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in features])
            rows = np.arange(rb.num_rows)
            votes = np.zeros((rb.num_rows, len(kinds)), dtype=np.int32)
            for feature, threshold, left, right, label, depth in trees:
                node = np.zeros(rb.num_rows, dtype=np.int32)
                for _ in range(depth):
                    node = np.where(x[rows, feature[node]] <= threshold[node], left[node], right[node])
                votes += label[node][:, None] == kinds
            found = [*votes.T, kinds[votes.argmax(axis=1)]]
            names = rb.schema.names + [f"votes_{k}" for k in classes] + ["state"]
            yield pa.RecordBatch.from_arrays([*rb.columns, *(pa.array(np.ascontiguousarray(v)) for v in found)], names=names)

    return run


def hard_vote_batches(df: DataFrame, forest: dict, features: list[str], classes=(0, 1, 2)) -> DataFrame:
    """The columns of :func:`hard_vote`, found for a whole Arrow batch at a time.

    Each step down a tree is one array operation for all rows of a batch, which takes
    far less time for each row than SQL's lambda functions. The pass hides the rows'
    partitioning and needs Python workers, so it suits long logs that are decoded there anyway.
    """
    ship_package(df.sparkSession)
    trees = []
    for _tid, tree in sorted(forest.items()):
        (feature, threshold, left, right, nodes), depth = _dense(tree)
        ints = [np.array(v, dtype=np.int32) for v in (feature, left, right, [int(n.label) for n in nodes])]
        trees.append((ints[0], np.array(threshold, dtype=np.float64), *ints[1:], depth))
    added = [T.StructField(name, T.IntegerType()) for name in (*(f"votes_{k}" for k in classes), "state")]
    return df.mapInArrow(_vote_fn(trees, features, tuple(classes)), T.StructType(df.schema.fields + added))


def soft_vote_index(df: DataFrame, forest: dict, features: list[str], n_classes: int) -> DataFrame:
    """Add ``prediction_index``: argmax of the summed normalised leaf class counts.

    Trees are added in tree order starting from zero and each leaf's counts
    are divided by their total, the same arithmetic as Spark ML's forest.
    """
    walked, dense = _walk(df, forest, features)
    base = [f"`{c}`" for c in df.columns]
    probs = []
    for t, (arrs, _d) in dense.items():
        rows = []
        for nd in arrs[4]:
            counts = list(nd.counts or [0.0] * n_classes)
            total = float(sum(counts))
            rows.append([float(c) / total if total else 0.0 for c in counts])
        probs.append(f"get({_json_array(rows, 'array<double>')}, _n{t})")
    zero = ", ".join("0.0D" for _ in range(n_classes))
    sums = (
        f"aggregate(array({', '.join(probs)}), array({zero}), "
        "(acc, p) -> IF(p IS NULL, acc, zip_with(acc, p, (a, b) -> a + b)))"
    )
    best = _ARGMAX.format(arr="p", t="DOUBLE")
    r = f"aggregate(array({sums}), CAST(NULL AS DOUBLE), (a, p) -> CAST({best} AS DOUBLE))"
    return walked.selectExpr(*base, f"inline(array(named_struct('prediction_index', {r})))")


# ---------------------------------------------------------------- Spark ML export

def spark_model_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Flatten a saved Spark ML forest's node data into a node table.

    Columns: tree_id, node_id, is_leaf, feature, threshold (go left when
    value <= threshold), left_child, right_child (NULL at leaves),
    class_counts (training weight per label index) and prediction (leaf class
    index). Node ids are the saved ids; the root is the node no split points to.
    """
    data = spark.read.parquet(model_path.rstrip("/") + "/data")
    nd = F.col("nodeData")
    is_leaf = nd["leftChild"] < 0
    out = data.select(
        F.col("treeID").cast("int").alias("tree_id"),
        nd["id"].cast("int").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, nd["split"]["featureIndex"]).cast("int").alias("feature"),
        F.when(~is_leaf, nd["split"]["leftCategoriesOrThreshold"][0]).cast("double").alias("threshold"),
        F.when(~is_leaf, nd["leftChild"]).cast("int").alias("left_child"),
        F.when(~is_leaf, nd["rightChild"]).cast("int").alias("right_child"),
        nd["impurityStats"].cast("array<double>").alias("class_counts"),
        nd["prediction"].cast("double").alias("prediction"),
    )
    return out


def load_spark_forest(nodes: DataFrame) -> dict:
    """Load a node table from :func:`spark_model_nodes` for scoring."""
    df = nodes.select(
        "tree_id", "node_id", "is_leaf", "feature", "threshold",
        F.col("left_child").alias("left"), F.col("right_child").alias("right"),
        F.col("prediction").alias("label"), F.col("class_counts").alias("counts"),
    )

    def root(tree):
        children = set()
        for nid, node in tree.items():
            if not node.is_leaf:
                children.update([node.left, node.right])
        roots = [nid for nid in tree if nid not in children]
        if len(roots) != 1:
            raise ValueError("forest tree has no single root")
        return roots[0]

    return _collect(df, root)
