"""Node-table scoring equals a plain tree walk; malformed trees are caught."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rotorcast.config import FEATURES
from rotorcast.operators.forest import hard_vote, load_stored_forest, summarise
from rotorcast.schemas import MODEL_NODES


def _walk(rows, tree, x):
    node = 1
    while not rows[(tree, node)]["is_leaf"]:
        r = rows[(tree, node)]
        v = x[r["feature"]]
        node = r["left_node_id"] if (not math.isnan(v) and v <= r["threshold"]) else r["right_node_id"]
    return int(rows[(tree, node)]["prediction"])


def test_hard_vote_matches_walk(spark, tables):
    nodes = spark.read.schema(MODEL_NODES).parquet(f"{tables}/model_nodes.parquet")
    forest = load_stored_forest(nodes)
    rows = {(r.tree_id, r.node_id): r.asDict() for r in nodes.collect()}
    trees = sorted({t for t, _n in rows})
    rng = random.Random(5)
    pts = []
    for i in range(300):
        x = [rng.uniform(0, 2000), rng.uniform(150, 260), rng.uniform(0, 30), rng.uniform(10, 90), rng.uniform(30, 90), rng.uniform(0, 1)]
        if i % 17 == 0:
            x[rng.randrange(6)] = float("nan")
        if i % 23 == 0:
            x[rng.randrange(6)] = float("inf")
        pts.append((i, *x))
    df = spark.createDataFrame(pts, "id long, " + ", ".join(f"{c} double" for c in FEATURES))
    got = {r.id: (r.state, r.votes_0, r.votes_1, r.votes_2) for r in hard_vote(df, forest, list(FEATURES)).collect()}
    for p in pts:
        votes = [_walk(rows, t, list(p[1:])) for t in trees]
        counts = [votes.count(k) for k in range(3)]
        state = counts.index(max(counts))
        assert got[p[0]] == (state, *counts)


def test_summary_flags_malformed_trees(spark):
    rows = [
        (0, 1, False, 0, 1.0, 2, 3, 0.0), (0, 2, True, None, None, None, None, 0.0), (0, 3, True, None, None, None, None, 1.0),
        (1, 1, False, 0, 1.0, 2, 3, 0.0), (1, 2, True, None, None, None, None, 0.0),
        (2, 2, True, None, None, None, None, 0.0),
        (3, 1, True, None, None, None, None, 2.0),
    ]
    df = spark.createDataFrame(rows, "tree_id int, node_id int, is_leaf boolean, feature int, threshold double, left_node_id int, right_node_id int, prediction double")
    got = {r.tree_id: (r.nodes, r.leaves, r.depth, r.root_feature, r.valid) for r in summarise(df).collect()}
    assert got[0] == (3, 2, 1, 0, True)
    assert got[1][4] is False
    assert got[2][4] is False
    assert got[3] == (1, 1, 0, None, True)
    assert F is not None
