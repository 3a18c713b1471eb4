"""Laws of the training jobs: accuracy floors, holdout shares, export and publish round trips."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotorcast.plans import models


def test_core_model_accuracy_and_holdout(spark, tables):
    rows = models.train_core_state_model(spark, tables)
    n = rows.count()
    hits = rows.where(F.col("label") == F.col("prediction")).count()
    assert hits >= 0.9 * n
    valid = models.core_training_rows(spark, tables).count()
    assert n == valid
    h = models.evaluate_holdout(spark, tables).first()
    assert abs(h.n - 0.3 * valid) <= 0.02 * valid
    assert abs(h.error + h.success - 1.0) < 1e-9
    assert h.success >= 0.85


def test_gateway_export_and_publish(spark, tables):
    nodes = models.export_model_nodes(spark, tables)
    rows = nodes.collect()
    assert len({r.tree_id for r in rows}) == 10
    by = {(r.tree_id, r.node_id): r for r in rows}
    for r in rows:
        if not r.is_leaf:
            assert (r.tree_id, r.left_child) in by and (r.tree_id, r.right_child) in by
            assert r.feature is not None and r.threshold is not None and r.leaf_label is None
        else:
            assert r.left_child is None and r.right_child is None and r.leaf_label is not None
    recs = models.published_gateway_records(spark, tables)
    assert recs.count() == 10
    assert recs.where(F.col("key").isNotNull() | (F.col("topic") != "model")).count() == 0
    schema = T.ArrayType(nodes.schema)
    back = recs.select(F.explode(F.from_json("value", schema)).alias("n")).select("n.*")
    assert back.count() == nodes.count()
    assert back.exceptAll(nodes).count() == 0
    assert models.model_records(nodes, publish=False).count() == 0


def test_gateway_predictions_are_present_labels(spark, tables):
    out = models.train_gateway_state_model(spark, tables)
    labels = {r.t for r in out.select(F.col("label").cast("string").alias("t")).distinct().collect()}
    preds = {r.predicted_label for r in out.select("predicted_label").distinct().collect()}
    assert preds <= labels
    n = out.count()
    assert out.where(F.col("label").cast("string") == F.col("predicted_label")).count() >= 0.85 * n


def test_exported_core_votes_equal_each_trees_prediction(spark, tables_small):
    from rotorcast.config import FEATURES, work_dir
    from rotorcast.operators import training as TR
    from rotorcast.operators.forest import hard_vote, load_spark_forest, spark_model_nodes

    rows = models.core_training_rows(spark, tables_small).checkpoint()
    model = TR.train_core_model(rows)
    path = work_dir(spark, "test_core_export") + "/model"
    model.write().overwrite().save(path)
    forest = load_spark_forest(spark_model_nodes(spark, path))
    data = TR.assemble(rows.withColumn("rid", F.monotonically_increasing_id()))
    mine = {r.rid: (r.votes_0, r.votes_1, r.votes_2) for r in hard_vote(data.drop("features"), forest, list(FEATURES)).collect()}
    votes = {}
    for tree in model.trees:
        for r in tree.transform(data).select("rid", "prediction").collect():
            v = votes.setdefault(r.rid, [0, 0, 0])
            v[int(r.prediction)] += 1
    assert {k: tuple(v) for k, v in votes.items()} == mine
